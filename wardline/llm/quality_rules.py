"""Heuristic text quality rules, with failures recorded as a bitmask per document.

Scanning the text is the expensive step, so every rule is evaluated once and the *ledger* table stores the metrics
and one bit per failed rule. A *policy* is a mask over those bits. Changing the policy or measuring a rule's impact
then only requires checking a single integer column. Implemented entirely in Spark SQL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from wardline.execution import with_columns_no_pushdown, repartition_small_input
from wardline.functions.sql import literal, literals, to_named_columns
from wardline.llm.words import WORD_PATTERN, split_words

WINDOW_WORDS = 5
SYMBOL_PATTERN = "[#*$%&|<>]"
MEASUREMENTS = (
    *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
    *("n_lines", "n_letters", "n_upper"),
)

# Failure condition for each rule. Bit positions follow this order, so new rules must be appended at the end.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "n_dup_lines >= 3 AND 100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "shouting": "100 * n_upper > 50 * n_letters",
}
RULE_BITMASKS = {rule: 1 << bit for bit, rule in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rejection rules. Published versions are immutable; any change needs a new version."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITMASKS[rule] for rule in set(self.rules))

    @property
    def keeps(self) -> str:
        """SQL predicate matching the ledger rows that pass this policy."""
        return f"(failed_bits & {self.mask}) = 0"


BASE_POLICY = Policy(1, ("too_few_words", "repeated_phrases"))
CURRENT_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "odd_word_length",
        "few_letters",
        "shouting",
    ),
)
POLICIES = {policy.version: policy for policy in (BASE_POLICY, CURRENT_POLICY)}


def _count_matching_chars(char_class: str) -> str:
    """Return SQL that counts the characters in ``text`` matching a regex character class such as ``[a-z]``."""
    return f"length(regexp_replace(text, {literal(f'[^{char_class[1:]}+')}, ''))"


def _find_repeated_window_starts(windows_col: str) -> str:
    """Return SQL for the ascending start positions of duplicate windows in a sorted array of (phrase, start)."""
    matches_neighbour = " OR ".join(
        f"w.phrase = get({windows_col}, i {sign} 1).phrase" for sign in "-+"
    )
    return f"sort_array(filter({windows_col}, (w, i) -> {matches_neighbour}).start)"


def _evaluate_rules(docs_df: DataFrame, passthrough_expr: str) -> DataFrame:
    """Compute the metrics and ``failed_bits`` for each row, keeping ``passthrough_expr`` as the ``carried`` column."""
    df = repartition_small_input(
        docs_df.select(
            *to_named_columns(carried=passthrough_expr, text="coalesce(text, '')")
        )
    )
    lines_expr = (
        f"filter(split(text, '\\n'), line -> line RLIKE {literal(WORD_PATTERN)})"
    )
    df = with_columns_no_pushdown(df, words=split_words("text"), lines=lines_expr)
    ngram_words = ", ".join(f"words[i + {offset}]" for offset in range(WINDOW_WORDS))
    start_words = f"slice(words, 1, greatest(size(words) - {WINDOW_WORDS - 1}, 0))"
    df = with_columns_no_pushdown(
        df,
        n_words="size(words)",
        word_chars="length(array_join(words, ''))",
        n_symbols=_count_matching_chars(SYMBOL_PATTERN),
        n_letters=_count_matching_chars(r"[\p{L}\p{M}]"),
        n_upper=_count_matching_chars(r"[\p{Lu}]"),
        n_lines="size(lines)",
        n_dup_lines="size(lines) - size(array_distinct(lines))",
        phrases=f"transform({start_words}, (w, i) -> concat_ws(' ', {ngram_words}))",
    )
    # Most texts have no duplicate windows, so check with a hash set first and skip the slower sort.
    sorted_windows = (
        "sort_array(transform(phrases, (p, i) -> struct(p AS phrase, i AS start)))"
    )
    df = with_columns_no_pushdown(
        df,
        windows=f"IF(size(array_distinct(phrases)) < size(phrases), {sorted_windows}, array())",
    )
    df = with_columns_no_pushdown(df, starts=_find_repeated_window_starts("windows"))
    coverage_increments = (
        f"transform(starts, (s, i) -> least(s - get(starts, i - 1), {WINDOW_WORDS}))"
    )
    df = with_columns_no_pushdown(
        df,
        n_repeat_words=f"aggregate({coverage_increments}, 0, (total, n) -> total + n)",
    )
    metrics_df = df.select(
        "carried",
        *to_named_columns(**{name: f"bigint({name})" for name in MEASUREMENTS}),
    )
    bitmask_expr = " | ".join(
        f"IF({condition}, {RULE_BITMASKS[rule]}L, 0L)"
        for rule, condition in RULES.items()
    )
    return metrics_df.withColumn("failed_bits", expr(bitmask_expr))


def build_ledger(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, the ``MEASUREMENTS`` and ``failed_bits`` for each row, in one scan with no shuffle.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` the words covered by any five-word window that occurs more than once in the text.

    Null text is treated as empty: all metrics are 0 and it fails ``too_few_words``. Long texts are not truncated.
    Duplicate rows and rows with null ids are preserved, and empty input returns no rows.
    """
    return _evaluate_rules(docs_df, "doc_id").withColumnRenamed("carried", "doc_id")


def apply_policy(ledger_df: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add ``policy_version`` and the ``kept`` flag to a ledger, overwriting those columns if they exist."""
    return ledger_df.withColumns(
        {"policy_version": lit(policy.version), "kept": expr(policy.keeps)}
    )


def filter_by_policy(docs_df: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return the rows that pass the policy, preserving all columns without a join."""
    return (
        _evaluate_rules(docs_df, "struct(*)").filter(policy.keeps).select("carried.*")
    )


def compute_rule_ablations(
    ledger_df: DataFrame, policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """Return one row per rule with its failure count and the impact of toggling only that rule under ``policy``.

    ``docs_changed`` and ``words_changed`` count what would be recovered by disabling an ``enforced`` rule, or lost by
    enabling an unenforced one. ``implied_bits`` marks the rules that fail whenever this one does, and is null if it
    never fails. The ledger is pre-aggregated by bitmask. An empty ledger returns no rows.
    """
    bitmask_counts_df = ledger_df.groupBy("failed_bits").agg(
        *to_named_columns(docs="count(*)", words="sum(n_words)")
    )
    per_rule_df = bitmask_counts_df.selectExpr(
        "*", f"posexplode(array({literals(RULES)})) AS (bit, rule)"
    )
    fails_rule = "bit_get(failed_bits, bit) = 1"
    is_sole_failure = (
        f"{fails_rule} AND (failed_bits & {policy.mask} & ~shiftleft(1L, bit)) = 0"
    )
    return per_rule_df.groupBy(
        "rule", "bit", *to_named_columns(enforced=f"bit_get({policy.mask}L, bit) = 1")
    ).agg(
        *to_named_columns(
            docs_failed=f"sum(IF({fails_rule}, docs, 0))",
            docs_changed=f"sum(IF({is_sole_failure}, docs, 0))",
            words_changed=f"sum(IF({is_sole_failure}, words, 0))",
            implied_bits=f"bit_and(IF({fails_rule}, failed_bits, NULL))",
        )
    )
