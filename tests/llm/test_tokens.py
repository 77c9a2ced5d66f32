"""Test segment encoding and cached token counts against full-text encoding by the tokenizer libraries."""

import json
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, create_documents_df
from tests.support.tables import assert_rows_equal, read_rows
from wardline.llm import jobs, tokenizer
from wardline.llm.token_counts import TokenCountCache, count_tokens
from wardline.llm.tokenizer import (
    CachedSegmentEncoder,
    BroadcastTokenizer,
    TextEncoder,
    load_encoder,
    resolve_tokenizer_path,
)

BYTE_LEVEL_TOKENIZER = resolve_tokenizer_path(jobs.COUNTING_TOKENIZER)
WORD_LEVEL_TOKENIZER = resolve_tokenizer_path(jobs.PACKING_TOKENIZER)
FRAGMENTS = (
    *"ab Z9.,!?;:'|<>  \n\t\r\v\f\x00\x1f\x7féèßÀΣİ日😀̸́",
    *"\x85\xa0 ᠎ ​   　",
    *("'s", "'ll", "| |", "<|endoftext|>", "<|startoftext|>", "<|end"),
)


def reference_token_ids(path, texts):
    encodings = Tokenizer.from_file(str(path)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("path", [BYTE_LEVEL_TOKENIZER, WORD_LEVEL_TOKENIZER])
def test_segment_encoding_matches_reference_when_cache_overflows(path, monkeypatch):
    monkeypatch.setattr(tokenizer, "MEMORY_BYTES", 5_000)
    rng = random.Random(0)
    encoder = load_encoder("tokenizers", path.read_bytes())
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=rng.randint(0, 30))) for _ in range(6_000)),
    ]
    actual = []
    for start, stop in [
        (0, 1),
        *((start, start + 500) for start in range(1, len(texts), 500)),
    ]:
        batch_ids, offsets = encoder.encode(pa.array(texts)[start:stop])
        actual += [
            token_ids.tolist() for token_ids in np.split(batch_ids, offsets[1:-1])
        ]
    assert isinstance(encoder, CachedSegmentEncoder)
    assert actual == reference_token_ids(path, texts)


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(BYTE_LEVEL_TOKENIZER.read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    assert isinstance(
        load_encoder("tokenizers", json.dumps(config).encode()), TextEncoder
    )


def test_sample_token_counts_match_reference(spark, sample):
    rows = read_rows(sample, "documents")
    token_counts = map(
        len, reference_token_ids(BYTE_LEVEL_TOKENIZER, [row["text"] for row in rows])
    )
    expected = [
        (row["doc_id"], len(row["text"].encode()), count, count > 1024)
        for row, count in zip(rows, token_counts)
    ]
    assert_rows_equal(jobs.count_tokens(spark, sample), expected)


def test_large_table_code_path_handles_edge_cases(odd_docs, no_docs, as_if_large):
    token_counts = map(
        len,
        reference_token_ids(BYTE_LEVEL_TOKENIZER, [row[1] for row in EDGE_CASE_ROWS]),
    )
    expected = [
        (row[0], len((row[1] or "").encode()), count)
        for row, count in zip(EDGE_CASE_ROWS, token_counts)
    ]
    assert_rows_equal(
        count_tokens(odd_docs, BYTE_LEVEL_TOKENIZER).drop("digest"), expected
    )
    assert count_tokens(no_docs, BYTE_LEVEL_TOKENIZER).collect() == []


def test_counts_tokens_with_sentencepiece_model(odd_docs):
    path = resolve_tokenizer_path("piece_bpe_32k.model")
    processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
    expected = [(row[0], len(processor.encode(row[1] or ""))) for row in EDGE_CASE_ROWS]
    assert_rows_equal(
        count_tokens(odd_docs, path).select("doc_id", "n_tokens"), expected
    )


def test_encodes_and_appends_only_distinct_cache_misses(spark, tmp_path):
    cache = TokenCountCache(
        spark, tmp_path, BroadcastTokenizer.send(spark, BYTE_LEVEL_TOKENIZER).version
    )
    # Seed the cache with an impossible count to verify that the text is not re-encoded.
    cache.append(
        spark.sql(
            "SELECT unhex(sha2('old text', 256)) AS digest, 777L AS n_tokens FROM range(2)"
        )
    )
    docs = create_documents_df(
        spark, [(1, "old text"), (2, "new text"), (3, "new text"), (4, "New  text")]
    )
    for _ in range(2):
        counts_df = count_tokens(docs, BYTE_LEVEL_TOKENIZER, tmp_path).select(
            "doc_id", "n_tokens"
        )
        assert_rows_equal(counts_df, [(1, 777), (2, 2), (3, 2), (4, 3)])
        assert cache.read().count() == 4
    assert_rows_equal(
        count_tokens(docs, WORD_LEVEL_TOKENIZER, tmp_path).select("n_tokens"),
        [(2,)] * 4,
    )


def test_duplicate_texts_with_repeated_or_null_ids_are_encoded_once(spark, tmp_path):
    rows = (
        [(1, "one text")] * 4
        + [(None, "no id at all")] * 5
        + [(2, "also"), (2, "also"), (3, "also")]
    )
    counts_df = count_tokens(
        create_documents_df(spark, rows), BYTE_LEVEL_TOKENIZER, tmp_path
    ).select("doc_id", "n_tokens")
    assert_rows_equal(counts_df, [(doc_id, len(text.split())) for doc_id, text in rows])
    assert (
        TokenCountCache(
            spark,
            tmp_path,
            BroadcastTokenizer.send(spark, BYTE_LEVEL_TOKENIZER).version,
        )
        .read()
        .count()
        == 3
    )
