"""Test language identification against exhaustive segmentation and on held-out documents."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support.tables import read_rows
from wardline.llm import jobs, language
from wardline.llm.lattice import Lattice, PieceTrie
from wardline.llm.tokenizer import resolve_tokenizer_path

PIECES = [b"a", b"b", b"\xc3", b"\xa9", b"ab", b"ba", b"aba", b"\xc3\xa9", b"abab\xc3"]
WORDS = ["ababa", "b", "ababé", "éé"]


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


def fit(docs, **options):
    return language.fit(docs, resolve_tokenizer_path(jobs.PIECE_VOCABULARY), **options)


@pytest.fixture(scope="module")
def models(spark):
    return fit(
        create_documents_df(
            spark,
            [
                (n, generate_text(n, lang=lang), lang)
                for n, lang in enumerate(["en", "de", "ru"] * 10)
            ],
        )
    )


def test_forward_algorithm_sums_over_all_segmentations():
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 3).T
    actual = Lattice.of(pa.array(WORDS), PieceTrie.of(PIECES)).log_likelihoods(
        np.log(probabilities)
    )
    expected = [
        sum(
            probabilities[piece_ids].prod(axis=0)
            for piece_ids in enumerate_segmentations(word.encode())
        )
        for word in WORDS
    ]
    assert actual == pytest.approx(np.log(expected))


def test_expected_counts_are_weighted_by_segmentation_probability():
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)))
    frequencies = np.array([2, 1, 5, 3])
    expected = np.zeros(len(PIECES))
    for word, frequency in zip(WORDS, frequencies):
        likelihoods = {
            tuple(piece_ids): math.prod(probabilities[piece_ids])
            for piece_ids in enumerate_segmentations(word.encode())
        }
        for piece_ids, likelihood in likelihoods.items():
            np.add.at(
                expected,
                list(piece_ids),
                frequency * likelihood / sum(likelihoods.values()),
            )
    lattice = Lattice.of(pa.array(WORDS), PieceTrie.of(PIECES))
    assert lattice.expected_counts(np.log(probabilities), frequencies) == pytest.approx(
        expected
    )


def test_probabilities_sum_to_one_per_language(models):
    assert models.languages == ("de", "en", "ru")
    assert np.exp(models.log_probs).sum(axis=0) == pytest.approx(1)


def test_identifies_language_of_held_out_documents(spark, sample):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample, "documents")}
    predictions = jobs.identify_languages(spark, sample, docs_per_language=50).collect()
    assert len(predictions) == len(labels)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )


def test_prediction_uses_full_text(models):
    text = generate_text(1, 20_000, "en") + " " + generate_text(2, 60_000, "ru").upper()
    assert models.predict(pa.array([text])).to_pylist() == [
        {"lang_pred": "ru", "score": 1.0}
    ]


def test_texts_without_letters_are_undetermined(odd_docs):
    predictions = language.predict_languages(odd_docs, fit(odd_docs)).collect()
    expected = [
        (row[0], not any(map(str.isalpha, row[1] or ""))) for row in EDGE_CASE_ROWS
    ]
    assert Counter(
        (row.doc_id, row.lang_pred == "und") for row in predictions
    ) == Counter(expected)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 <= row.score <= 1
        for row in predictions
    )


def test_ties_resolve_to_first_language_and_are_filtered_out(spark):
    docs = create_documents_df(
        spark, [(1, "same words", "b"), (2, "same words", "a"), (3, "123", "c")]
    )
    tied_models = fit(docs, passes=1)
    assert [
        tuple(row)
        for row in language.predict_languages(docs, tied_models)
        .filter("doc_id = 1")
        .collect()
    ] == [(1, "a", 0.5)]
    assert language.filter_languages(docs, tied_models).isEmpty()


def test_filter_keeps_requested_languages_and_preserves_columns(odd_docs, models):
    filtered_df = language.filter_languages(
        odd_docs.filter("doc_id >= 100"), models, wanted=["de"]
    )
    assert filtered_df.columns == odd_docs.columns
    assert [
        (row.doc_id, row.lang, row.prediction) for row in filtered_df.collect()
    ] == [(102, "de", "extra")]


def test_handles_empty_input_and_empty_training_set(no_docs, odd_docs, models):
    assert language.predict_languages(no_docs, models).collect() == []
    assert {
        row[1:] for row in language.predict_languages(odd_docs, fit(no_docs)).collect()
    } == {("und", 0.0)}
