"""Token counts cached by content digest, so each distinct text is encoded only once, within and across runs."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardline.execution import (
    broadcast_if_small,
    create_literal_df,
    new_temp_path,
    repartition_small_input,
    staged,
)
from wardline.functions.sql import to_named_columns
from wardline.llm.tokenizer import BroadcastTokenizer
from wardline.llm.words import iter_chunk_slices
from wardline.sources import files

_COUNT_SCHEMA = "digest binary, n_tokens bigint"
# Only nulls are normalised, since case, whitespace and Unicode form can all affect the token count.
_CONTENT = "coalesce(text, '')"
_DIGEST = f"unhex(sha2({_CONTENT}, 256))"
# Includes doc_id so that duplicate texts get different join keys, which avoids skew.
_ROW_HASH = "xxhash64(doc_id, text)"


class TokenCountCache:
    """Persistent cache of token counts keyed by content digest, with one directory per tokenizer version.

    The cache is append-only and each row is valid independently. Interrupted or concurrent runs can leave missing
    or duplicate rows, but cannot corrupt it.
    """

    def __init__(self, spark: SparkSession, cache_dir: str, version: str):
        self._spark = spark
        self._path = files.join(cache_dir, f"tokenizer={version}")

    def read(self) -> DataFrame:
        """Return the cached counts, or an empty DataFrame if nothing has been written yet."""
        if not files.exists(self._spark, self._path):
            return create_literal_df(self._spark, [], _COUNT_SCHEMA)
        return self._spark.read.schema(_COUNT_SCHEMA).parquet(self._path)

    def append(self, counts_df: DataFrame) -> None:
        counts_df.write.mode("append").parquet(self._path)


def _count_uncached_tokens(
    uncached_df: DataFrame, tokenizer: BroadcastTokenizer
) -> DataFrame:
    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                _, offsets = tokenizer.encoder().encode(batch["text"][chunk])
                yield pa.record_batch(
                    {"digest": batch["digest"][chunk], "n_tokens": np.diff(offsets)}
                )

    return uncached_df.select(*to_named_columns(digest=_DIGEST), "text").mapInArrow(
        count_partition_tokens, _COUNT_SCHEMA
    )


def _find_cache_misses(digests_df: DataFrame, cached_df: DataFrame) -> DataFrame:
    """Return one ``row`` hash per uncached text, with ``is_repeated`` set if no id uniquely identifies a copy."""
    row_counts_df = digests_df.groupBy("digest", "row").agg(
        *to_named_columns(times="count(*)")
    )
    candidates_df = row_counts_df.groupBy("digest").agg(
        *to_named_columns(single="min(IF(times = 1, row, NULL))", least="min(row)")
    )
    misses_df = candidates_df.join(cached_df, "digest", "left_anti")
    return misses_df.select(
        *to_named_columns(row="nvl(single, least)", is_repeated="single IS NULL")
    )


def count_tokens(
    docs_df: DataFrame, tokenizer_file: str | Path, cache_dir: str | None = None
) -> DataFrame:
    """Return ``doc_id``, the text's ``digest``, its UTF-8 length ``n_bytes`` and ``n_tokens`` for each row.

    Each distinct text missing from ``cache_dir`` is encoded once and its count is appended to the cache. If no
    directory is given, a new temporary cache is used. Finding cache misses shuffles digests rather than texts, and
    if there are no misses the texts are scanned only once.

    Null text is treated as empty and has no tokens. Long texts are not truncated. Duplicate rows and rows with null
    ids are preserved, though their text is encoded only once. Empty input returns no rows.
    """
    spark = docs_df.sparkSession
    tokenizer = BroadcastTokenizer.send(spark, tokenizer_file)
    cache = TokenCountCache(spark, cache_dir or new_temp_path(spark), tokenizer.version)
    texts_df = repartition_small_input(docs_df.select("doc_id", "text"))
    metadata_cols = to_named_columns(
        digest=_DIGEST, n_bytes=f"bigint(octet_length({_CONTENT}))", row=_ROW_HASH
    )
    digests_df = staged(texts_df.select("doc_id", *metadata_cols))

    misses_df = staged(_find_cache_misses(digests_df, cache.read()))
    for is_repeated, num_misses in misses_df.groupBy("is_repeated").count().collect():
        row_hashes_df = misses_df.filter(misses_df.is_repeated == is_repeated).select(
            "row"
        )
        lookup_df = broadcast_if_small(row_hashes_df, row_bytes=32, count=num_misses)
        uncached_df = texts_df.select("text", *to_named_columns(row=_ROW_HASH)).join(
            lookup_df, "row"
        )
        cache.append(
            _count_uncached_tokens(
                uncached_df.distinct() if is_repeated else uncached_df, tokenizer
            )
        )

    counts_df = cache.read().distinct()
    return digests_df.join(counts_df, "digest").select(
        "doc_id", "digest", "n_bytes", "n_tokens"
    )
