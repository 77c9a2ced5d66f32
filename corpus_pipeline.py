"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Results are materialized to shared storage and read back, so
losing an executor never recomputes an earlier stage. All stages except the last preserve their input schema.
Edge cases are handled as documented by each operator, and every stage accepts an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from wardline.execution import staged
from wardline.llm import language, mixing, packing, quality_rules, simhash
from wardline.llm.jobs import (
    EOS_TOKEN_ID,
    DEFAULT_MIX_CONFIG,
    PACKING_TOKENIZER,
    PIECE_VOCABULARY,
)
from wardline.llm.tokenizer import resolve_tokenizer_path
from wardline.sources.tables import read_table


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including those with null or empty text."""
    return quality_rules.filter_by_policy(docs)


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language models on the labelled documents and drop texts that clearly match none of the languages."""
    return language.filter_languages(
        docs, language.fit(docs, resolve_tokenizer_path(PIECE_VOCABULARY))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest ID in each SimHash group."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. A document appears once for each time it is sampled."""
    return mixing.sample_mixture(docs, DEFAULT_MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token IDs and position, ready for ``packing.assemble_sequences``."""
    chunks_df = packing.tokenize_and_chunk(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), EOS_TOKEN_ID
    )
    return packing.pack_chunks(chunks_df).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("language_id", filter_by_language),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
