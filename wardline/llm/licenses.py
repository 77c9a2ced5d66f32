"""Licence detection: a trained classifier predicts a family for each paragraph, and template matching confirms it.

Detection is one Spark SQL projection with the model inlined as literals, so it needs no shuffle or Python worker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardline.execution import with_columns_no_pushdown, repartition_small_input
from wardline.functions.sql import (
    collection_literal,
    literal,
    literals,
    to_named_columns,
)
from wardline.llm.license_model import (
    CLASSES,
    MIN_SIMILARITY,
    TEMPLATES,
    TERM,
    UNKNOWN,
    LicenseModel,
    train,
)

SAMPLE_PARAGRAPHS = 2_000
MIN_PROBABILITY = 0.5

_MAX_SAMPLE_CHARS = 2_000
# A paragraph ends at an empty line, or at a line break after a sentence. Wrapped lines stay together.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n)|(?<=[.!?][ \r]\n)|[ \t\r]*+\n)\s*+"
_PARAGRAPHS = f"split(coalesce(text, ''), {literal(_PARAGRAPH_BREAK)})"


def fit(docs: DataFrame, sample_paragraphs: int = SAMPLE_PARAGRAPHS) -> LicenseModel:
    """Train the classifier with up to ``sample_paragraphs`` hash-sampled corpus paragraphs as background text."""
    sample_rate = sample_paragraphs / max(docs.count(), 1)
    sampled_df = docs.filter(
        f"pmod(xxhash64(doc_id), {2**53}) / {2**53} < {literal(sample_rate)}"
    )
    paragraphs_df = sampled_df.selectExpr(f"explode({_PARAGRAPHS}) AS text").filter(
        f"length(text) <= {_MAX_SAMPLE_CHARS}"
    )
    background_df = (
        paragraphs_df.distinct()
        .select("text", *to_named_columns(draw="xxhash64(text)"))
        .sort("draw")
        .limit(sample_paragraphs)
    )
    return train([row.text for row in background_df.collect()])


def _add_struct_fields(array_expr: str, *keep_fields: str, **new_fields: str) -> str:
    """Build SQL that projects each struct ``p`` in an array to ``keep_fields`` plus ``new_fields``."""
    fields = [
        *(f"p.{name} AS {name}" for name in keep_fields),
        *(f"{expr} AS {name}" for name, expr in new_fields.items()),
    ]
    return f"transform({array_expr}, p -> struct({', '.join(fields)}))"


def _classify_paragraphs(model: LicenseModel) -> str:
    """Build SQL that predicts the most likely class for each paragraph with at least one model feature.

    Other paragraphs are dropped, since the bias alone would classify them as unknown.
    """
    indexed = (
        f"transform({_PARAGRAPHS}, (part, i) -> struct(i AS paragraph, part AS text))"
    )
    base_fields = ("paragraph", "text")
    with_words = _add_struct_fields(
        indexed,
        *base_fields,
        words=f"regexp_extract_all(lower(p.text), {literal(TERM)}, 0)",
    )
    bigrams = "transform(slice(p.words, 2, size(p.words)), (word, i) -> concat(p.words[i], ' ', word))"
    with_ngrams = _add_struct_fields(
        with_words, *base_fields, grams=f"concat(p.words, {bigrams})"
    )
    with_features = _add_struct_fields(
        with_ngrams,
        *base_fields,
        "grams",
        features=f"filter(p.grams, g -> g IN ({literals(model.weights)}))",
    )

    add_weights = f"zip_with(sums, {collection_literal(model.weights, 'map<string, array<double>>')}[g], (a, b) -> a + b)"
    bias = collection_literal(model.bias, "array<double>")
    logits = (
        f"aggregate(array_distinct(p.features), {bias}, (sums, g) -> {add_weights})"
    )
    with_logits = _add_struct_fields(
        f"filter({with_features}, p -> size(p.features) > 0)",
        *base_fields,
        "grams",
        logits=logits,
    )
    return _add_struct_fields(
        with_logits,
        *base_fields,
        "grams",
        family=f"elt(int(array_position(p.logits, array_max(p.logits))), {literals(CLASSES)})",
        probability="1 / aggregate(p.logits, 0D, (total, logit) -> total + exp(logit - array_max(p.logits)))",
    )


def detect_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = MIN_PROBABILITY,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``: the paragraphs assigned a family with at least ``min_probability``.

    Each finding has the zero-based ``paragraph`` index, its ``text``, the ``family`` and its calibrated
    ``probability``. ``similarity`` is the highest fraction of n-grams the paragraph contains from any of the family's
    templates, and the finding is ``confirmed`` if that is at least ``min_similarity``. Each paragraph gets one family,
    with ties broken by order in ``CLASSES``.

    Null and empty texts have no findings, and long texts are not truncated. Duplicate rows and null ids are
    preserved, and empty input yields empty output.
    """
    has_family = (
        f"p.family <> '{UNKNOWN}' AND p.probability >= {literal(min_probability)}"
    )
    candidates = f"filter({_classify_paragraphs(model)}, p -> {has_family})"
    templates = f"{collection_literal(TEMPLATES, 'map<string, array<array<string>>>')}[p.family]"
    similarity = f"array_max(transform({templates}, t -> size(array_intersect(p.grams, t)) / size(t)))"
    finding_fields = ("paragraph", "text", "family", "probability")
    with_similarity = _add_struct_fields(
        candidates, *finding_fields, similarity=similarity
    )
    findings = _add_struct_fields(
        with_similarity,
        *finding_fields,
        "similarity",
        confirmed=f"p.similarity >= {literal(min_similarity)}",
    )
    return with_columns_no_pushdown(
        repartition_small_input(docs.select("doc_id", "text")), findings=findings
    ).drop("text")
