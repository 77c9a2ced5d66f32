"""Small test corpora and pure Python reference implementations of logic shared by several operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "words",
        "size",
        "key",
        "score",
        "kept",
        "node",
        "id",
        "row",
        "digest",
        "block",
        "length",
        "offset",
        "copies",
    ),
    *(
        "carried",
        "document",
        "prediction",
        "language",
        "learned",
        "fingerprint",
        "findings",
        "usable",
        "_row",
        "p",
    ),
)

_SYLLABLES = {
    "en": ("the", "ing", "and", "wh", "ed", "ly", "sh", "ough"),
    "de": ("sch", "ung", "keit", "ü", "ver", "ein", "ß", "ach"),
    "ru": ("ни", "то", "ст", "ов", "ра", "ко", "ый", "же"),
}


def generate_text(seed: int, num_words: int = 60, lang: str = "en") -> str:
    """Generate synthetic text from the syllables of ``lang``, with twelve words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) + "." for start in range(0, num_words, 12)
    )


# Synthetic test data: empty, very long or deliberately malformed texts.
EDGE_CASE_TEXTS = (
    *(
        None,
        "",
        " \t\n\v\f\r ",
        "one",
        "Two WORDS",
        "12 345 ...",
        "a\x00b \x1c c\x85d\xa0 e  f　 \n g",
    ),
    *(
        "Émile İstanbul ΟΔΟΣ. é ß",
        "日本語のテキスト。😀😀 👩‍👩",
        "it's  they'll 'd x'S a.b,c!? 1,5",
    ),
    *(
        "a<|endoftext|> b <|endoftext|>\n<|startoftext|>",
        "| | || |a| |",
        "x\r\n\r\nx\r\n \n\n",
        "ha " * 300,
    ),
    *("ab" * 3_000, generate_text(0, 30_000)),
)
EDGE_CASE_ROWS = (
    *(
        (doc_id, text, ("en", None)[doc_id % 2], ("web", None, "")[doc_id % 3])
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ),
    *[(100, generate_text(1), "en", "web")] * 2,
    *(
        (101, generate_text(1), "en", "books"),
        (102, generate_text(2), "en", "web"),
        (102, generate_text(3, lang="de"), "de", "web"),
    ),
    *(
        (None, generate_text(4), "en", "web"),
        (None, None, None, None),
        (-(2**63), generate_text(5), "en", "é"),
    ),
)


def _to_arrow_table(rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) rows. Missing trailing fields are null."""
    return spark.createDataFrame(_to_arrow_table(rows)).repartition(3)


def write_documents(data_dir: Path, rows: Iterable[Sequence]) -> Path:
    pq.write_table(_to_arrow_table(rows), data_dir / "documents.parquet")
    return data_dir


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace. If ``lower`` is set, lowercase ASCII letters only."""
    return re.findall(
        r"[^ \t-\r]+", (text or "").encode().lower().decode() if lower else text or ""
    )


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest node index in each node's connected component."""
    components = [{node} for node in range(num_nodes)]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return [min(component) for component in components]
