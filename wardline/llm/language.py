"""Language identification using unigram models marginalised over segmentations.

Each language assigns a probability to every subword piece in a shared public vocabulary. A text's likelihood is the
product of its piece probabilities, summed over all segmentations, so no single tokenisation favours a language.
Pieces never cross word boundaries, so the sum factorises over words and is computed once per distinct word.
"""

from __future__ import annotations

import string
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from wardline.execution import cached, repartition_small_input
from wardline.functions.sql import lookup, to_named_columns
from wardline.llm.lattice import Lattice, PieceTrie, read_pieces
from wardline.llm.words import DictionaryEncodedWords, decode_utf8, iter_chunk_slices
from wardline.ml.arrays import tree_aggregate_sum

UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 2_000
EM_PASSES = 3
MIN_SCORE = 0.65
MAX_LANGUAGES = 512

# Each model is interpolated with a uniform distribution using this weight. Unlike additive smoothing, this doesn't
# bias predictions on unseen pieces towards low-resource languages.
_UNIFORM_SMOOTHING_WEIGHT = 0.01
_MAX_LATTICE_CELLS = 2**20
_ASCII_NON_LETTERS = "".join(
    chr(code) for code in range(128) if chr(code) not in string.ascii_letters
)
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class LanguageModels:
    """Unigram models. ``log_probs`` has one row per ``trie`` piece and one column per language, in sorted order."""

    languages: tuple[str, ...]
    trie: PieceTrie
    log_probs: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods with one row per text and one column per language."""
        words = _pretokenize(texts)
        word_scores = np.zeros((len(self.languages), len(words.distinct)))
        for chunk in iter_chunk_slices(
            words.distinct, _MAX_LATTICE_CELLS // max(len(self.languages), 4)
        ):
            word_scores[:, chunk] = (
                Lattice.of(words.distinct[chunk], self.trie)
                .log_likelihoods(self.log_probs)
                .T
            )
        return np.column_stack(
            [words.total(language_scores) for language_scores in word_scores]
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely language and its posterior probability under a uniform prior."""
        best_idx = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        has_letters = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if self.languages:
            log_likelihoods = self.log_likelihoods(texts)[has_letters]
            best_idx[has_letters] = log_likelihoods.argmax(axis=1)
            score[has_letters] = 1 / np.exp(
                log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
            ).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        return pa.StructArray.from_arrays(
            [labels, pa.array(score)], type=_PREDICTION_TYPE
        )


def _pretokenize(texts: pa.Array) -> DictionaryEncodedWords:
    """Split texts into lowercase words, each prefixed with a space to match the vocabulary.

    Case, digits and ASCII punctuation carry little signal and are dropped.
    """
    words = DictionaryEncodedWords.split(pc.ascii_lower(texts), _ASCII_NON_LETTERS)
    normalized = pc.binary_join_element_wise(
        " ", pc.utf8_lower(decode_utf8(words.distinct)), ""
    )
    return DictionaryEncodedWords(normalized, words.ids, words.bounds)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for words in (
                _pretokenize(texts[chunk]) for chunk in iter_chunk_slices(texts)
            ):
                languages = pa.repeat(language, len(words.distinct))
                yield pa.record_batch(
                    {
                        "language": languages,
                        "word": words.distinct,
                        "n": np.bincount(words.ids),
                    }
                )


def _add_expected_counts(
    shared: Broadcast, batches: Iterator[pa.RecordBatch], counts: np.ndarray
) -> None:
    trie, log_probs = shared.value
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            rows = batch.filter(pc.equal(batch["language"], language))
            for chunk in iter_chunk_slices(rows["word"], _MAX_LATTICE_CELLS // 4):
                lattice = Lattice.of(rows["word"][chunk], PieceTrie(*trie))
                counts[:, language] += lattice.expected_counts(
                    log_probs[:, language], rows["n"][chunk].to_numpy()
                )


def fit(
    docs: DataFrame,
    vocabulary_path: str | Path,
    docs_per_language: int = DOCS_PER_LANGUAGE,
    passes: int = EM_PASSES,
) -> LanguageModels:
    """Fit piece probabilities on ``text`` and ``lang`` by expectation maximisation, with uniform initialisation.

    Each language is trained on the full text of up to roughly ``docs_per_language`` documents, sampled by hashing
    ``doc_id``. Rows with a null language or text are skipped. Languages whose texts contain no words are omitted,
    so empty input yields no models. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    sc = docs.sparkSession.sparkContext
    labelled_df = docs.filter("lang IS NOT NULL")
    doc_counts = dict(
        sorted(labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    pieces = sorted(
        {*read_pieces(vocabulary_path), *(bytes([byte]) for byte in range(256))} - {b""}
    )
    trie = PieceTrie.of(pieces)
    log_probs = np.full((len(pieces), len(doc_counts)), -np.log(len(pieces)))
    if not doc_counts:
        return LanguageModels((), trie, log_probs)

    sample_rates = {
        language: docs_per_language / count for language, count in doc_counts.items()
    }
    sampled_df = labelled_df.filter(
        f"pmod(xxhash64(doc_id), {2**53}) / {2**53} < {lookup('lang', sample_rates)}"
    )
    train_df = sampled_df.select(
        "text",
        *to_named_columns(
            language=lookup("lang", {name: idx for idx, name in enumerate(doc_counts)})
        ),
    )
    partial_counts_df = repartition_small_input(train_df).mapInArrow(
        _count_words, "language int, word string, n bigint"
    )
    num_partitions = sc.defaultParallelism
    with cached(
        partial_counts_df.repartition(num_partitions, "word")
        .groupBy("language", "word")
        .agg(*to_named_columns(n="sum(n)"))
    ) as word_counts_df:
        for _ in range(max(passes, 1)):
            e_step = partial(
                _add_expected_counts, sc.broadcast((tuple(trie), log_probs))
            )
            counts = tree_aggregate_sum(
                word_counts_df, num_partitions, e_step, log_probs.shape, float
            )
            totals = counts.sum(axis=0)
            log_probs = np.log(
                (1 - _UNIFORM_SMOOTHING_WEIGHT) * counts / np.maximum(totals, 1)
                + _UNIFORM_SMOOTHING_WEIGHT / len(pieces)
            )
    trained_languages = tuple(
        language for language, total in zip(doc_counts, totals) if total
    )
    return LanguageModels(
        trained_languages, trie, np.ascontiguousarray(log_probs[:, totals > 0])
    )


def _build_prediction_column(docs: DataFrame, models: LanguageModels) -> Column:
    languages = models.languages
    broadcast_params = docs.sparkSession.sparkContext.broadcast(
        (tuple(models.trie), models.log_probs)
    )

    @arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        trie, log_probs = broadcast_params.value
        local_models = LanguageModels(languages, PieceTrie(*trie), log_probs)
        predictions = [
            local_models.predict(texts[chunk]) for chunk in iter_chunk_slices(texts)
        ]
        return pa.chunked_array(predictions, _PREDICTION_TYPE).combine_chunks()

    # Mark the UDF nondeterministic so Catalyst doesn't duplicate it in a filter or push it below a repartition.
    return predict.asNondeterministic()("text").alias("prediction")


def predict_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return ``doc_id``, the predicted ``lang_pred`` and its posterior ``score`` per row, using only the full text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if no language was trained. Ties
    are broken by language name. Duplicate rows and null ids are preserved, and empty input yields empty output.
    """
    texts_df = repartition_small_input(docs.select("doc_id", "text"))
    return texts_df.select("doc_id", _build_prediction_column(docs, models)).select(
        "doc_id", "prediction.*"
    )


def filter_languages(
    docs: DataFrame,
    models: LanguageModels,
    wanted: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the full rows predicted to be in a ``wanted`` language (default: any trained) with ``min_score`` or more."""
    predictions_df = repartition_small_input(docs).select(
        *to_named_columns(document="struct(*)"), _build_prediction_column(docs, models)
    )
    is_target_language = col("prediction.lang_pred").isin(
        list(models.languages if wanted is None else wanted)
    )
    return predictions_df.filter(
        is_target_language & (col("prediction.score") >= min_score)
    ).select("document.*")
