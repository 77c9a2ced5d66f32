"""Batch text encoding with a public tokenizer file, tokenizing each distinct word only once.

Most words in a corpus are repeats. If a tokenizer is known never to cross word boundaries, texts are split at those
boundaries into *segments*, whose token ids are kept in an LRU cache. Other tokenizers encode whole texts. Both paths
return the same ids as the underlying library, without added special tokens, truncation or padding.
"""

from __future__ import annotations

import hashlib
import json
import os
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from importlib import metadata
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from wardline.functions import ragged
from wardline.llm.words import (
    WHITESPACE,
    DictionaryEncodedWords,
    decode_utf8,
    build_byte_mask,
)

TOKEN_ID_DTYPE = "<u4"
MEMORY_BYTES = 12 * 2**20

_LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}
_SEGMENTS_PER_CALL = 256
# Cannot occur within a segment, since the text would be split before the space.
_SEPARATOR = "| |"
_PUNCTUATION = ".,;:!?"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0xC2, 0x80, 0x81, 0x9A, 0xA0)

# The two normaliser and pre-tokenizer configurations known to process segments independently.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    _WHITESPACE_NORMALIZER,
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_SEGMENTABLE_CONFIGS = (
    (None, _BYTE_LEVEL | {"use_regex": True}),
    (
        {"type": "Sequence", "normalizers": _LOWERCASE_NORMALIZERS},
        {
            "type": "Sequence",
            "pretokenizers": [
                _WORD_SPLIT_PRE_TOKENIZER,
                _BYTE_LEVEL | {"use_regex": False},
            ],
        },
    ),
)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError("Name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return Path(tokenizer_dir, name)


def _split_segments(texts: pa.Array) -> DictionaryEncodedWords:
    """Split before whitespace that follows non-whitespace, and before punctuation that follows an ASCII letter."""
    data, offsets = ragged.from_binary(texts)
    is_space = build_byte_mask(WHITESPACE)
    candidates = (
        np.flatnonzero(build_byte_mask(WHITESPACE + _PUNCTUATION)[data[2:]]) + 2
    )
    prev_bytes = data[candidates - 1]
    follows_word = np.where(
        prev_bytes < 0x80,
        prev_bytes > ord(" "),
        ~np.isin(data[candidates - 2], _UNICODE_SPACE_BYTES),
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        is_space[data[candidates]],
        follows_word,
        build_byte_mask(string.ascii_letters)[prev_bytes],
    )
    is_boundary[offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    return DictionaryEncodedWords.numbered(
        ragged.to_binary(data, segment_offsets),
        np.searchsorted(segment_offsets, offsets),
    )


class TextEncoder:
    """Encoder that passes each whole text to the tokenizer library. Null text is treated as empty."""

    def __init__(self, encode_one: Callable[[str], Sequence[int]]):
        self._encode_one = encode_one

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets that delimit each text."""
        ids = [
            np.array(self._encode_one(text or ""), TOKEN_ID_DTYPE)
            for text in decode_utf8(texts).to_pylist()
        ]
        return np.concatenate(
            [np.zeros(0, TOKEN_ID_DTYPE), *ids]
        ), ragged.lengths_to_offsets([len(text_ids) for text_ids in ids])


class CachedSegmentEncoder:
    """Encoder that tokenizes only the segments missing from its LRU cache. Null text is treated as empty."""

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        tokenizer.add_special_tokens(
            [tokenizers.AddedToken(_SEPARATOR, normalized=False)]
        )
        self._separator = tokenizer.token_to_id(_SEPARATOR)
        self._library = _build_text_encoder(tokenizer)
        self._known = pa.schema(
            {"segment": pa.binary(), "ids": pa.binary()}
        ).empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets that delimit each text."""
        segments = _split_segments(texts)
        ids, offsets = ragged.from_binary(
            self._look_up(segments.distinct).take(segments.ids), TOKEN_ID_DTYPE
        )
        return ids, offsets[segments.bounds]

    def _look_up(self, segments: pa.Array) -> pa.Array:
        match_indices = pc.index_in(self._known["segment"], segments)
        hits = match_indices.drop_null().to_numpy()
        misses = np.setdiff1d(np.arange(len(segments)), hits, assume_unique=True)
        uncached_segments = segments.take(misses)
        new_entries = pa.table(
            {"segment": uncached_segments, "ids": self._ask(uncached_segments)}
        )
        batch_entries = pa.concat_tables(
            [self._known.filter(match_indices.is_valid()), new_entries]
        )
        entries_by_recency = pa.concat_tables(
            [batch_entries, self._known.filter(match_indices.is_null())]
        )
        num_retained = np.searchsorted(
            np.cumsum(pc.binary_length(entries_by_recency["segment"]).to_numpy()),
            MEMORY_BYTES,
        )
        self._known = entries_by_recency.slice(0, num_retained).combine_chunks()
        return (
            batch_entries["ids"]
            .combine_chunks()
            .take(np.argsort(np.concatenate([hits, misses])))
        )

    def _ask(self, segments: pa.Array) -> pa.Array:
        """Return each segment's token ids as bytes. Segments are concatenated in batches to reduce call overhead."""
        batch_offsets = np.append(
            np.arange(0, len(segments), _SEGMENTS_PER_CALL), len(segments)
        )
        delimited_segments = pc.binary_join_element_wise(
            segments, _SEPARATOR.encode(), b""
        )
        ids, _ = self._library.encode(
            pc.binary_join(
                pa.ListArray.from_arrays(batch_offsets, delimited_segments), b""
            )
        )
        is_separator = ids == self._separator
        return ragged.to_binary(
            ids[~is_separator],
            np.append(0, np.flatnonzero(is_separator) - np.arange(len(segments))),
        )


def _build_text_encoder(tokenizer: tokenizers.Tokenizer) -> TextEncoder:
    return TextEncoder(
        lambda text: tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids
    )


def load_encoder(library: str, definition: bytes) -> TextEncoder | CachedSegmentEncoder:
    """Build the fastest encoder that produces exact token ids, given the contents of a tokenizer file."""
    if library == "sentencepiece":
        return TextEncoder(
            sentencepiece.SentencePieceProcessor(model_proto=definition).encode
        )
    # Each Spark task has one core, but by default the library starts a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    steps = (tokenizer.normalizer, tokenizer.pre_tokenizer)
    pipeline_config = tuple(
        None if step is None else json.loads(step.__getstate__()) for step in steps
    )
    has_cross_segment_token = any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or set(token.content) & set(WHITESPACE + _PUNCTUATION)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    is_segmentable = (
        pipeline_config in _SEGMENTABLE_CONFIGS and not has_cross_segment_token
    )
    return (
        CachedSegmentEncoder(tokenizer)
        if is_segmentable
        else _build_text_encoder(tokenizer)
    )


@dataclass(frozen=True)
class BroadcastTokenizer:
    """A tokenizer file broadcast to the executors, so they do not need a local copy.

    ``version`` is a digest of the file and the library version, which together determine the token ids.
    """

    version: str
    content: Broadcast

    @classmethod
    def send(cls, spark: SparkSession, path: str | Path) -> Self:
        if not (library := _LIBRARY_BY_EXTENSION.get(Path(path).suffix)):
            raise ValueError(
                f"A tokenizer file ends in {' or '.join(_LIBRARY_BY_EXTENSION)}, unlike {path}"
            )
        definition = Path(path).read_bytes()
        version = hashlib.sha256(
            f"{library} {metadata.version(library)}\n".encode() + definition
        ).hexdigest()
        return cls(
            version,
            spark.sparkContext.broadcast(
                {"library": library, "definition": definition}
            ),
        )

    def encoder(self) -> TextEncoder | CachedSegmentEncoder:
        """Return this worker's encoder, stored on the broadcast value so later tasks can reuse its cache."""
        content = self.content.value
        if "encoder" not in content:
            content["encoder"] = load_encoder(content["library"], content["definition"])
        return content["encoder"]
