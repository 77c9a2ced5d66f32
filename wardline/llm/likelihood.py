"""Score texts by their probability under an unpruned n-gram model of the corpus.

The model grows with the corpus and does not fit on one machine, but a *block* of a few megabytes of text only needs
the states and arcs of its own n-grams. Each block therefore sends its distinct n-grams and their training counts to
the shards that own them, and receives the totals over all blocks. It then compiles and traverses its part of the
automaton. A frequent n-gram is shuffled once per block and is sharded by its own hash rather than its history's, so
frequent words cause no skew. N-grams are identified by 64-bit hashes, as is usual for large models (Heafield 2011).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id

from wardline.execution import (
    apply_to_groups,
    checkpoint,
    repartition_small_input,
    shuffles_removed,
)
from wardline.functions import ragged
from wardline.functions.sql import to_named_columns
from wardline.llm.automaton import BEGIN, END, Automaton, Ngrams, Smoothing
from wardline.llm.words import (
    MAX_CHUNK_BYTES,
    DictionaryEncodedWords,
    iter_chunk_slices,
)
from wardline.ml.arrays import splitmix64_hash

NGRAM_ORDER = 3

# Nearly all counts are small and are encoded in one byte. This sentinel means: read the next value of large_counts.
_LARGE_COUNT_THRESHOLD = 255
_BLOCK_SCHEMA = "doc_ids array<bigint>, learned array<boolean>, lengths array<bigint>, tokens binary, word_keys binary"
_COUNT_REQUEST_SCHEMA = "block bigint, shard bigint, keys binary, counts binary"
_COUNT_RESPONSE_SCHEMA = "block bigint, shard bigint, counts binary, large_counts binary, all_counts bigint, all_keys bigint"
_SCORE_SCHEMA = "doc_id bigint, learned boolean, n_tokens bigint, n_known bigint, base_score double, score double"


def _encode_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Encode texts as one row, wrapping each in ``BEGIN`` and ``END``. Token ids are byte-shuffled to compress better."""
    words = DictionaryEncodedWords.split(pc.ascii_lower(docs["text"]))
    marker_positions = np.column_stack([words.bounds[:-1], words.bounds[1:]]).ravel()
    tokens = np.insert(
        words.ids + 2, marker_positions, np.tile([BEGIN, END], docs.num_rows)
    ).astype("<i4")
    hashes = map(xxhash.xxh64_intdigest, words.distinct.to_numpy(zero_copy_only=False))
    word_keys = np.array([BEGIN, END, *hashes], np.uint64)
    doc_columns = {
        "doc_ids": docs["doc_id"],
        "learned": docs["learned"],
        "lengths": pa.array(np.diff(words.bounds) + 2),
    }
    list_columns = {
        name: pa.ListArray.from_arrays([0, docs.num_rows], values)
        for name, values in doc_columns.items()
    }
    compressed = pa.compress(
        tokens.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True
    )
    return pa.record_batch(
        list_columns | {"tokens": [compressed], "word_keys": [word_keys.tobytes()]}
    )


@dataclass(frozen=True)
class _TokenBlock:
    """A flat array of token ids, with document offsets in ``bounds`` and the hash of each word."""

    tokens: np.ndarray
    bounds: np.ndarray
    learned: np.ndarray
    word_keys: np.ndarray

    @classmethod
    def decode(cls, row: pa.RecordBatch | pa.Table) -> Self:
        offsets = ragged.lengths_to_offsets(row["lengths"][0].values.to_numpy())
        byte_planes = pa.decompress(
            row["tokens"][0].as_buffer(), 4 * offsets[-1], "zstd"
        )
        tokens = (
            np.frombuffer(byte_planes, np.uint8).reshape(4, -1).T.ravel().view("<i4")
        )
        is_train = row["learned"][0].values.to_numpy(zero_copy_only=False)
        return cls(
            tokens,
            offsets,
            is_train,
            np.frombuffer(row["word_keys"][0].as_py(), np.uint64),
        )

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and hash key of each n-gram that lies within a document."""
        ends = ragged.concat_ranges(
            self.bounds[:-1] + order - 1,
            np.maximum(np.diff(self.bounds) - order + 1, 0),
        )
        keys = token_hashes = self.word_keys.take(self.tokens)
        for shift in range(1, order):
            keys = splitmix64_hash(keys[:-1]) ^ token_hashes[shift:]
        return ends, keys[ends - (order - 1)]


def _ask(
    batches: Iterator[pa.RecordBatch], order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield count requests: each block's sorted keys and training counts, range-partitioned across shards."""
    for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
        block = _TokenBlock.decode(row)
        ends, all_keys = block.ngrams(order)
        keys, counts = np.unique(all_keys, return_counts=True)
        held_out_keys, held_out_counts = np.unique(
            all_keys[~block.learned.repeat(np.diff(block.bounds))[ends]],
            return_counts=True,
        )
        counts[np.searchsorted(keys, held_out_keys)] -= held_out_counts
        shard_ids, sizes = np.unique((keys >> 32) * shards >> 32, return_counts=True)
        offsets = ragged.lengths_to_offsets(sizes)
        payload = {
            "keys": ragged.to_binary(keys, offsets),
            "counts": ragged.to_binary(counts.astype(np.uint32), offsets),
        }
        routing_columns = {
            "block": pa.repeat(row["block"][0], len(shard_ids)),
            "shard": shard_ids.view(np.int64),
        }
        yield pa.record_batch(routing_columns | payload)


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    is_large = counts >= _LARGE_COUNT_THRESHOLD
    return {
        "counts": ragged.to_binary(
            np.minimum(counts, _LARGE_COUNT_THRESHOLD).astype(np.uint8), offsets
        ),
        "large_counts": ragged.to_binary(
            counts[is_large], ragged.lengths_to_offsets(is_large)[offsets]
        ),
    }


def _unpack_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    small_counts, offsets = ragged.from_binary(rows["counts"])
    counts = small_counts.astype(np.int64)
    counts[small_counts == _LARGE_COUNT_THRESHOLD] = ragged.from_binary(
        rows["large_counts"], np.int64
    )[0]
    return counts, offsets


def _lookup_counts(questions: pa.Table) -> pa.Table:
    """Return each requested key's corpus count. The first row also has the shard's total and distinct n-gram counts."""
    requested_keys, offsets = ragged.from_binary(questions["keys"], np.uint64)
    keys, key_indices = np.unique(requested_keys, return_inverse=True)
    counts = np.bincount(
        key_indices, ragged.from_binary(questions["counts"], np.uint32)[0]
    ).astype(np.int64)
    non_begin_counts = counts[keys != BEGIN]
    is_first = np.arange(questions.num_rows) == 0
    totals = {
        "all_counts": is_first * non_begin_counts.sum(),
        "all_keys": is_first * np.count_nonzero(non_begin_counts),
    }
    routing_columns = {name: questions[name] for name in ("block", "shard")}
    return pa.table(
        routing_columns | _pack_counts(counts[key_indices], offsets) | totals
    )


def _iter_seen_ngrams(
    block: _TokenBlock, counts_by_order: list[np.ndarray]
) -> Iterator[Ngrams]:
    """Yield the block's n-grams seen in training, from order 2 up. Their prefixes and suffixes are always seen too."""
    lower_order_ids = block.tokens
    for order, counts in enumerate(counts_by_order, 2):
        ends, keys = block.ngrams(order)
        key_indices = np.unique(keys, return_inverse=True)[1]
        is_seen = counts > 0
        end_by_key = np.empty(len(counts), np.int64)
        end_by_key[key_indices] = ends
        end_by_key = end_by_key[is_seen]
        yield Ngrams(
            counts[is_seen],
            block.tokens[end_by_key],
            lower_order_ids[end_by_key - 1],
            lower_order_ids[end_by_key],
        )
        lower_order_ids = np.zeros_like(block.tokens)
        lower_order_ids[ends] = (np.cumsum(is_seen) - 1)[key_indices]


def _score_block(
    rows: pa.Table, order: int, smoothing: Smoothing, tokens: int, distinct: int
) -> pa.Table:
    """Score a block's texts, given its encoded row and its count responses."""
    rows = rows.sort_by([("order", "ascending"), ("shard", "ascending")])
    block, (counts, offsets) = _TokenBlock.decode(rows.slice(0, 1)), _unpack_counts(
        rows
    )
    unigram_counts, *higher_order_counts = np.split(
        counts,
        offsets[np.searchsorted(rows["order"].to_numpy(), np.arange(2, order + 1))],
    )
    word_counts = unigram_counts[np.unique(block.word_keys, return_inverse=True)[1]]
    unigram_probs = smoothing.unigram(word_counts, tokens, distinct)
    automaton = Automaton.compile(
        word_counts,
        unigram_probs,
        _iter_seen_ngrams(block, higher_order_counts),
        smoothing,
    )
    is_predicted = np.arange(len(word_counts)) != BEGIN
    token_metrics = {
        "n_known": (is_predicted & (word_counts > 0))[block.tokens],
        "base_score": (is_predicted * np.log10(unigram_probs))[block.tokens],
        "score": automaton.traverse(block.tokens),
    }
    doc_columns = {
        "doc_id": rows["doc_ids"][0].values,
        "learned": block.learned,
        "n_tokens": np.diff(block.bounds) - 1,
    }
    return pa.table(
        doc_columns
        | {
            name: ragged.reduce_segments(values, block.bounds)
            for name, values in token_metrics.items()
        }
    )


def score_texts(
    docs: DataFrame,
    train_condition: str = "true",
    order: int = NGRAM_ORDER,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = MAX_CHUNK_BYTES,
) -> DataFrame:
    """Score every row with a model trained on the rows that match the SQL predicate ``train_condition``.

    To score one corpus against another, pass their union and a predicate that selects the training corpus. Tokens are
    the ASCII-lowercased words plus an end marker. Returns ``doc_id``, ``learned`` (whether the row was used in
    training), ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (total training tokens), and the
    text's log10 probability under the unigram model (``base_score``) and the full model (``score``).

    A null text is treated as empty and has only the end marker. A text longer than ``block_bytes`` gets its own block.
    Duplicate rows and rows with null ids are each counted and scored. With no training rows, every token is
    out of vocabulary and scores are 0. Empty input returns no rows.
    """

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _encode_block(batch[batch_slice])
            for batch in batches
            for batch_slice in iter_chunk_slices(batch["text"], block_bytes)
        )

    # Count n-gram orders sequentially so that only one order's keys are on disk at a time.
    with shuffles_removed(docs.sparkSession):
        texts = repartition_small_input(
            docs.select(
                "text",
                *to_named_columns(
                    doc_id="bigint(doc_id)", learned=f"({train_condition}) <=> true"
                ),
            )
        )
        blocks = checkpoint(
            texts.mapInArrow(encode_blocks, _BLOCK_SCHEMA).withColumn(
                "block", monotonically_increasing_id()
            )
        )
        num_shards = max(blocks.count(), 1)
        responses_by_order = []
        for ngram_order in range(order, 0, -1):
            requests = blocks.mapInArrow(
                partial(_ask, order=ngram_order, shards=num_shards),
                _COUNT_REQUEST_SCHEMA,
            )
            responses = apply_to_groups(
                requests, "shard", num_shards, _lookup_counts, _COUNT_RESPONSE_SCHEMA
            )
            responses_by_order.append(
                checkpoint(responses).withColumn("order", lit(ngram_order))
            )
    total_tokens, vocab_size = (
        responses_by_order[-1]
        .selectExpr("nvl(sum(all_counts), 0)", "nvl(sum(all_keys), 0)")
        .first()
    )

    rows = blocks.withColumn("order", lit(0))
    for responses in responses_by_order:
        rows = rows.unionByName(
            responses.drop("all_counts", "all_keys"), allowMissingColumns=True
        )
    score_fn = partial(
        _score_block,
        order=order,
        smoothing=smoothing,
        tokens=total_tokens,
        distinct=vocab_size,
    )
    scored = (
        rows.repartition(num_shards, "block")
        .groupBy("block")
        .applyInArrow(lambda group: score_fn(group), _SCORE_SCHEMA)
    )
    train_tokens = to_named_columns(train_tokens=f"{total_tokens}L")
    return scored.select(
        "doc_id", "learned", "n_tokens", "n_known", *train_tokens, "base_score", "score"
    )
