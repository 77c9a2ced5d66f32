"""Test the backoff automaton against a word-by-word reference implementation of the smoothed n-gram model."""

import math
import random
import zlib
from collections import Counter

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, words
from tests.support.tables import assert_rows_equal, read_rows
from wardline.llm import jobs
from wardline.llm.likelihood import score_texts

# Words never contain whitespace, so these sentinels cannot collide with a real word.
BEGIN, END = " begin", " end"


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order, self.counts = order, Counter()
        for text in texts:
            tokens = (BEGIN, *words(text, lower=True), END)
            self.counts.update(
                tokens[i : i + n]
                for n in range(1, order + 1)
                for i in range(len(tokens) - n + 1)
            )
        unigram_counts = [
            count
            for ngram, count in self.counts.items()
            if len(ngram) == 1 and ngram != (BEGIN,)
        ]
        self.tokens = sum(unigram_counts)
        self.distinct = len(unigram_counts)

    def probability(self, history, word):
        if not history:
            return (self.counts[word,] + 0.1) / (
                self.tokens + 0.1 * (self.distinct + 1)
            )
        backoff_prob = self.probability(history[1:], word)
        return (
            0.3
            * (self.counts[*history, word] + backoff_prob)
            / (self.counts[history] + 1)
            + 0.7 * backoff_prob
        )

    def describe(self, text):
        tokens = (BEGIN, *words(text, lower=True), END)
        ngrams = [
            (tokens[max(i - self.order + 1, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]
        unigram_score = math.fsum(
            math.log10(self.probability((), word)) for _, word in ngrams
        )
        score = math.fsum(math.log10(self.probability(*ngram)) for ngram in ngrams)
        return (
            len(ngrams),
            sum((word,) in self.counts for _, word in ngrams),
            self.tokens,
            unigram_score,
            score,
        )


def test_probabilities_sum_to_one_for_any_history():
    model = ReferenceNgramModel(["a b a b c", "b a", ""], 3)
    for history in [(BEGIN,), ("a", "b"), ("c", "a"), ("new", "new")]:
        assert sum(
            model.probability(history, word) for word in ("a", "b", "c", END, "new")
        ) == pytest.approx(1)


def test_sample_scores_match_reference_and_beat_unigram_baseline(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample, "documents")}
    held_out = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    model = ReferenceNgramModel(
        [texts[doc_id] for doc_id in texts.keys() - held_out], 3
    )
    expected = [
        (doc_id, doc_id in held_out, *model.describe(text))
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(jobs.score_likelihood(spark, sample), expected)
    assert sum(row[-1] - row[-2] for row in expected if row[1]) > 0


@pytest.mark.parametrize("order", [1, 2, 5])
def test_each_ngram_order_matches_reference_across_blocks(spark, order):
    rng = random.Random(order)
    texts = [
        " ".join(rng.choices("aAbcdefg"[: 3 + doc_id % 6], k=rng.randrange(150)))
        for doc_id in range(40)
    ]
    model = ReferenceNgramModel(texts[::3], order)
    scored_df = score_texts(
        create_documents_df(spark, enumerate(texts)),
        "doc_id % 3 = 0",
        order,
        block_bytes=1_000,
    )
    assert_rows_equal(
        scored_df,
        [
            (doc_id, doc_id % 3 == 0, *model.describe(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_scores_edge_cases_with_model_trained_on_one_source(odd_docs):
    model = ReferenceNgramModel(
        [row[1] for row in EDGE_CASE_ROWS if row[3] == "web"], 3
    )
    expected = [
        (row[0], row[3] == "web", *model.describe(row[1])) for row in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        score_texts(odd_docs, "source = 'web'", block_bytes=10_000), expected
    )


def test_scores_are_zero_without_training_data(odd_docs, no_docs):
    assert {row[3:] for row in score_texts(odd_docs, "false").collect()} == {
        (0, 0, 0.0, 0.0)
    }
    assert score_texts(no_docs).collect() == []
