"""Word splitting, both as Spark SQL expressions and as vectorised operations on Arrow batches within a task."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardline.functions import ragged
from wardline.functions.sql import literal

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE = " \t\n\v\f\r"

# Intermediate arrays use about 20 times the memory of the input text, so tasks process it in chunks.
MAX_CHUNK_BYTES = 4 * 2**20


def split_words(text_expr: str) -> str:
    """Return SQL that splits text into an array of words. Null text produces an empty array."""
    return f"regexp_extract_all(coalesce({text_expr}, ''), {literal(WORD_PATTERN)}, 0)"


def ascii_lower(text_expr: str) -> str:
    """Return SQL that lowercases ASCII letters and leaves all other characters unchanged."""
    return f"translate({text_expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def build_byte_mask(characters: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that marks the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


def iter_chunk_slices(
    texts: pa.Array, max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive whole texts totalling at most ``max_bytes``, unless a single text is larger."""
    return ragged.iter_batch_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes
    )


@dataclass(frozen=True)
class DictionaryEncodedWords:
    """The words in a batch of texts, dictionary-encoded so expensive operations run once per distinct word.

    ``ids`` holds each word's index into ``distinct``, and ``bounds`` holds the offsets that delimit each text.
    """

    distinct: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def numbered(cls, words: pa.Array, offsets: np.ndarray) -> Self:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array, separators: str = WHITESPACE) -> Self:
        """Split texts into words on the ASCII ``separators``. Null text produces no words."""
        data, offsets = ragged.from_binary(texts)
        is_word_byte = ~build_byte_mask(separators)[data]
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        inclusive_ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
        words = ragged.to_binary(
            data[is_word_byte], ragged.lengths_to_offsets(inclusive_ends - starts + 1)
        )
        return cls.numbered(words, np.searchsorted(starts, offsets))

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which has one value per distinct word, over the words of each text."""
        return ragged.reduce_segments(word_values[self.ids], self.bounds)


def decode_utf8(values: pa.Array) -> pa.Array:
    """Decode binary values to strings. Invalid UTF-8 bytes become the replacement character, as in Spark."""
    try:
        return values.cast(pa.binary()).cast(pa.string())
    except pa.ArrowInvalid:
        raw_values = values.cast(pa.binary()).to_pylist()
        return pa.array(
            [value and value.decode(errors="replace") for value in raw_values],
            pa.string(),
        )
