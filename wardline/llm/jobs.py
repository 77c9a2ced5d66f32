"""Corpus processing jobs over the ``documents``, ``labels`` and ``embeddings`` tables of a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.execution import staged
from wardline.functions.sql import to_named_columns
from wardline.llm import (
    embedding_dedup,
    language,
    licenses,
    likelihood,
    mixing,
    packing,
    quality_model,
    quality_rules,
    simhash,
    token_counts,
)
from wardline.llm.license_model import UNKNOWN
from wardline.llm.tokenizer import resolve_tokenizer_path
from wardline.sources.store import Store
from wardline.sources.tables import DataDir, read_table

PIECE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
DEFAULT_MIX_CONFIG = mixing.MixConfig(weights=(5, 2, 1))


def _in_fold(fold_index: int, folds: int) -> str:
    return f"crc32(string(doc_id)) % {folds} <=> {fold_index}"


_HELD_OUT_THIRD = _in_fold(1, 3)
_HELD_OUT_TENTH = _in_fold(0, 10)


def identify_languages(
    spark: SparkSession,
    data_dir: DataDir,
    docs_per_language: int = language.DOCS_PER_LANGUAGE,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Predict each document's language, training on the labelled documents with one third held out."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary_path = resolve_tokenizer_path(PIECE_VOCABULARY, tokenizer_dir)
    models = language.fit(
        docs.filter(f"NOT {_HELD_OUT_THIRD}"), vocabulary_path, docs_per_language
    )
    return language.predict_languages(docs, models).select(
        "doc_id", *to_named_columns(held_out=_HELD_OUT_THIRD), "lang_pred", "score"
    )


def score_quality(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Score each document's quality, training on all labels except a held-out third."""
    features_df = staged(
        quality_model.describe(read_table(spark, data_dir, "documents"))
    )
    model = quality_model.fit(
        features_df,
        read_table(spark, data_dir, "labels").filter(f"NOT {_HELD_OUT_THIRD}"),
    )
    scored_df = quality_model.score(features_df, model)
    return scored_df.select(
        "doc_id", *to_named_columns(held_out=_HELD_OUT_THIRD), "score", "predicted"
    )


def count_tokens(
    spark: SparkSession,
    data_dir: DataDir,
    cache_dir: str | None = None,
    limit: int = 1024,
    tokenizer: str = COUNTING_TOKENIZER,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens and flag those over ``limit``. Set ``cache_dir`` to reuse counts."""
    docs = read_table(spark, data_dir, "documents")
    counts_df = token_counts.count_tokens(
        docs, resolve_tokenizer_path(tokenizer, tokenizer_dir), cache_dir
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        *to_named_columns(over_limit=f"n_tokens > {limit}"),
    )


def mix_sources(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the word count to sample per document, with source weights cycling 5, 2, 1 and at most three epochs."""
    return mixing.allocate_samples(
        read_table(spark, data_dir, "documents"), DEFAULT_MIX_CONFIG
    )


def group_near_copies(
    spark: SparkSession,
    data_dir: DataDir,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = simhash.group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words, max_distance
    )
    return groups_df.select(
        "doc_id",
        *to_named_columns(fingerprint="lower(lpad(hex(fingerprint), 16, '0'))"),
        "component_id",
    )


def pack_sequences(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    sequence_length: int = packing.SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
    tokenizer: str = PACKING_TOKENIZER,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Bin-pack the documents into sequences and return each chunk's position with a checksum of its token ids.

    If ``output_dir`` is set, the token ids are also written there as the ``sequences`` table.
    """
    docs = read_table(spark, data_dir, "documents")
    chunks_df = packing.tokenize_and_chunk(
        docs, resolve_tokenizer_path(tokenizer, tokenizer_dir), end_id, sequence_length
    )
    chunks_df = chunks_df.select("*", *to_named_columns(ids_crc32="crc32(ids)"))
    packed_df = packing.pack_chunks(
        chunks_df if output_dir else chunks_df.drop("ids"), sequence_length
    )
    if output_dir:
        with Store(spark, output_dir).commit() as version:
            version.write_table("sequences", packing.assemble_sequences(packed_df))
    return packed_df.drop("ids")


def apply_quality_rules(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    policy_version: int = quality_rules.CURRENT_POLICY.version,
) -> DataFrame:
    """Write per-document quality metrics to ``rule_ledger`` with a rule ablation report, then apply the policy."""
    if (policy := quality_rules.POLICIES.get(policy_version)) is None:
        raise ValueError(f"The policy versions are {sorted(quality_rules.POLICIES)}")
    docs = read_table(spark, data_dir, "documents")
    with Store(spark, output_dir).commit() as version:
        ledger_df = version.write_table("rule_ledger", quality_rules.build_ledger(docs))
        version.write_json(
            "rules", {"rules": quality_rules.RULES, "bits": quality_rules.RULE_BITMASKS}
        )
        version.write_report(
            "rule_ablations",
            quality_rules.compute_rule_ablations(ledger_df, policy),
            order=["bit"],
        )
    return quality_rules.apply_policy(ledger_df, policy).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *to_named_columns(base_failed=f"NOT {quality_rules.BASE_POLICY.keeps}"),
        *("kept", "failed_bits", "policy_version"),
    )


def scan_licenses(
    spark: SparkSession,
    data_dir: DataDir,
    sample_paragraphs: int = licenses.SAMPLE_PARAGRAPHS,
) -> DataFrame:
    """Return each document's top confirmed licence and its paragraph, all confirmed families, and finding counts."""
    docs = read_table(spark, data_dir, "documents")
    findings_df = licenses.detect_licenses(docs, licenses.fit(docs, sample_paragraphs))
    confirmed_df = findings_df.select(
        "*", *to_named_columns(sure="filter(findings, f -> f.confirmed)")
    )
    top_finding_expr = "get(sure, int(array_position(sure.probability, array_max(sure.probability))) - 1)"
    return confirmed_df.select("*", *to_named_columns(best=top_finding_expr)).select(
        "doc_id",
        *to_named_columns(
            license=f"nvl(best.family, '{UNKNOWN}')",
            probability="best.probability",
            similarity="best.similarity",
            paragraph="best.paragraph",
            evidence="best.text",
            families="array_join(sort_array(array_distinct(sure.family)), ',')",
            n_confirmed="size(sure)",
            n_unconfirmed="size(findings) - size(sure)",
        ),
    )


def group_similar_embeddings(
    spark: SparkSession,
    data_dir: DataDir,
    min_cosine: float = embedding_dedup.MIN_COSINE,
    min_recall: float = embedding_dedup.MIN_RECALL,
    shard_size: int = embedding_dedup.SHARD_SIZE,
) -> DataFrame:
    """Group embeddings by cosine similarity, keeping the one with the smallest id in each group."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return embedding_dedup.group_similar(
        embeddings_df, min_cosine, min_recall, shard_size
    ).groups


def score_likelihood(
    spark: SparkSession, data_dir: DataDir, order: int = likelihood.NGRAM_ORDER
) -> DataFrame:
    """Return each document's log probability under an n-gram model trained with one tenth of the corpus held out."""
    scored_df = likelihood.score_texts(
        read_table(spark, data_dir, "documents"), f"NOT {_HELD_OUT_TENTH}", order
    )
    return scored_df.selectExpr(
        "doc_id", "NOT learned AS held_out", "* EXCEPT (doc_id, learned)"
    )
