"""Mix sources to target weights by weighted sampling without replacement (Efraimidis and Spirakis 2006).

A source's target is first filled with complete *epochs* of all its documents. For the remaining fraction, each
document draws an exponential key divided by its quality weight, and the source's documents are selected in key order
until the budget is reached. The selection reduces to a single cutoff key per source, so the plan has one row per
source and can be applied without shuffling the texts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from wardline.execution import (
    broadcast_if_small,
    with_columns_no_pushdown,
    repartition_small_input,
    staged,
)
from wardline.functions.sql import literal, literals, lookup, to_named_columns
from wardline.llm.words import split_words
from wardline.operators.keyed import join_null_safe
from wardline.operators.ordered import (
    SLICE_COLUMN,
    WindowFunction,
    SlicedWindow,
    group_total,
    sum_before,
)

MAX_EPOCHS = 3
MIN_QUALITY = 0.01
# TEXT_QUALITY is near 1 for prose. Its first factor penalises repeated words, and its second non-letter characters.
_NON_LETTER_PATTERN = literal(r"[^\p{L}\p{M}\s]+")
TEXT_QUALITY = (
    "try_divide(log1p(size(array_distinct(words))), log1p(size(words)))"
    f" * try_divide(length(regexp_replace(text, {_NON_LETTER_PATTERN}, '')), length(text))"
)
_SOURCE_ROW_BYTES = 256
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mixture. Sizes are word counts.

    ``weights`` is either a mapping by source name, with unlisted sources excluded, or a sequence that cycles over the
    sources in code point order, nulls last. The mixture is ``share`` times the size of the corpus. Each source is
    capped at ``max_epochs`` epochs, and any shortfall is redistributed among the others by weight. ``quality_column``
    names a column of per-document weights, such as a classifier score; if unset, ``TEXT_QUALITY`` is used.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = MAX_EPOCHS
    quality_column: str | None = None
    seed: int = 42

    @property
    def source_weight(self) -> str:
        """SQL expression for a source's weight, given its ``source`` name or zero-based rank ``place``."""
        if not isinstance(self.weights, Mapping):
            return f"array({literals(map(float, self.weights))})[int(place % {len(self.weights)})]"
        weights_by_name = {
            name: float(weight)
            for name, weight in self.weights.items()
            if name is not None
        }
        return f"IF(source IS NULL, {literal(float(self.weights.get(None, 0)))}, {lookup('source', weights_by_name, 0.0)})"


def _assign_sampling_keys(
    docs: DataFrame, config: MixConfig, passthrough_expr: str
) -> DataFrame:
    """Return each row's ``source``, ``size``, ``key`` and passthrough ``carried``. Hashed keys are stable across retries."""
    quality_col = (
        col(config.quality_column).cast("double")
        if config.quality_column
        else lit(None)
    )
    df = repartition_small_input(
        docs.select(
            "doc_id",
            "source",
            "text",
            quality_col.alias("given"),
            *to_named_columns(carried=passthrough_expr),
        )
    )
    df = with_columns_no_pushdown(df, words=split_words("text"))
    quality_expr = "nanvl(given, 0)" if config.quality_column else TEXT_QUALITY
    uniform_expr = f"(shiftrightunsigned(xxhash64({config.seed}, doc_id, text), 12) + 0.5D) / {2**52}"
    key_expr = f"-ln({uniform_expr}) / least(greatest({quality_expr}, {literal(MIN_QUALITY)}), 1e100D)"
    return df.select(
        "carried", "source", *to_named_columns(size="bigint(size(words))", key=key_expr)
    )


def _with_cumulative_sums(
    sources: DataFrame, order: Sequence[str], **window_functions: WindowFunction
) -> DataFrame:
    """Add cumulative sums over all sources, which may be too many for a single task."""
    df = sources.withColumn("whole", expr("source_size >= 0"))
    return (
        SlicedWindow.fitted_to(df, ["whole"], order)
        .apply(df, **window_functions)
        .drop("whole", SLICE_COLUMN)
    )


def _compute_targets(keyed_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target``: its weight times a common scale factor, limited to its cap.

    Sources reach their caps in order of cap / weight. Assuming that all sources before a given one are capped yields
    a lower bound on the scale factor. The bound is exact for one source, so the maximum is the true factor.
    """
    sizes = staged(
        keyed_docs.groupBy("source").agg(
            *to_named_columns(source_size="sum(size)", source_docs="count(*)")
        )
    )
    name_order = ["int(source IS NULL)", "coalesce(source, '')"]
    ranked = _with_cumulative_sums(
        sizes,
        name_order,
        place=sum_before("1L"),
        corpus_size=group_total("source_size"),
    )
    weighted = staged(
        ranked.select(
            "*",
            *to_named_columns(
                weight=config.source_weight, cap=f"{config.max_epochs} * source_size"
            ),
        )
    )
    window_functions = {
        "capped": sum_before("cap"),
        "lost": sum_before("weight"),
        "weights": group_total("weight"),
    }
    cumulative = _with_cumulative_sums(
        weighted.filter("weight > 0"), ["cap / weight", "place"], **window_functions
    )
    remaining_expr = f"{literal(float(config.share))} * corpus_size - capped"
    scale = (
        cumulative.selectExpr(
            f"max(try_divide({remaining_expr}, weights - lost))"
        ).first()[0]
        or 0.0
    )
    target_expr = f"least(double(cap), greatest(weight, 0D) * {literal(scale)})"
    return weighted.select(
        "source", "source_size", "source_docs", *to_named_columns(target=target_expr)
    )


def _join_sources(
    df: DataFrame, sources: DataFrame, num_sources: int, how: str = "inner"
) -> DataFrame:
    return join_null_safe(
        df, broadcast_if_small(sources, _SOURCE_ROW_BYTES, num_sources), ["source"], how
    )


def _compute_cutoffs(
    keyed_docs: DataFrame, budgets: DataFrame, num_sources: int
) -> DataFrame:
    """Find each source's largest key for which at least half of the document fits in the remaining ``budget``.

    The prefix sum runs in two stages: over key ranges, then over the keys of the range in which the budget runs out.
    The log of a key has a density below 1/e regardless of the weights, so a range holds fewer than sqrt(n) of a
    source's n documents, and no task sorts many more than that.
    """

    def with_remaining_budget(df: DataFrame, order: str) -> DataFrame:
        totals = df.groupBy("source", "budget", order).agg(
            *to_named_columns(size="sum(size)", last_key="max(key)")
        )
        preceding_size_expr = f"coalesce(sum(size) OVER (PARTITION BY source ORDER BY {order} {_PRECEDING_ROWS_FRAME}), 0)"
        return totals.withColumn("budget", expr(f"budget - {preceding_size_expr}"))

    bucketed_docs = _join_sources(keyed_docs, budgets, num_sources).withColumn(
        "range", expr("floor(ln(key) * sqrt(source_docs))")
    )
    eligible_ranges = with_remaining_budget(
        bucketed_docs.filter("budget > 0"), "range"
    ).filter("budget > 0")
    boundary_aggs = {
        "last_range": "max(range)",
        "budget": "min(budget)",
        "paid": "max(IF(size < budget, last_key, NULL))",
    }
    last_ranges = eligible_ranges.groupBy("source").agg(
        *to_named_columns(**boundary_aggs)
    )
    boundary_docs = _join_sources(
        bucketed_docs.drop("budget"), last_ranges, num_sources
    ).filter("range = last_range")
    selected_keys = (
        with_remaining_budget(boundary_docs, "key")
        .filter("size / 2 <= budget")
        .selectExpr("source", "key AS paid")
    )
    return (
        selected_keys.unionByName(last_ranges.select("source", "paid"))
        .groupBy("source")
        .agg(*to_named_columns(cut_off="max(paid)"))
    )


def _with_copies(df: DataFrame, keyed_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Plan the mixture from the staged ``keyed_docs`` and add ``copies`` to ``df``, which must have the same keys."""
    targets = _compute_targets(keyed_docs, config).withColumn(
        "epochs", expr("int(coalesce(try_divide(target, source_size), 0))")
    )
    num_sources = targets.count()
    budgets = targets.select(
        "source",
        "source_docs",
        *to_named_columns(budget="target - epochs * source_size"),
    )
    plan = staged(
        _join_sources(
            targets,
            _compute_cutoffs(keyed_docs, budgets, num_sources),
            num_sources,
            "left",
        )
    )
    return _join_sources(df, plan, num_sources).withColumn(
        "copies", expr("epochs + IF(key <= cut_off, 1, 0)")
    )


def allocate_samples(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's ``size``, its source's ``source_size`` and ``target``, and the words and ``copies`` sampled.

    Documents are never split, and a source misses its target by at most half a document. A null text has size 0, a
    null source is a separate source, and a source with no words is not sampled. Null or very low quality is clamped
    to ``MIN_QUALITY``. Duplicate rows share a key and are sampled together as one document. Empty input returns no
    rows. The result depends on the seed, but not on row order or partitioning.
    """
    keyed_docs = staged(_assign_sampling_keys(docs, config, "doc_id"))
    allocations = _with_copies(keyed_docs, keyed_docs, config)
    return allocations.selectExpr(
        "carried AS doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def sample_mixture(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixture: each row, with all its columns, once per copy assigned by ``allocate_samples``."""
    keyed_docs = staged(_assign_sampling_keys(docs, config, "doc_id"))
    allocations = _with_copies(
        _assign_sampling_keys(docs, config, "struct(*)"), keyed_docs, config
    )
    return allocations.selectExpr("carried", "explode(array_repeat(0, copies))").select(
        "carried.*"
    )
