"""Compact feature encoding for model input: one double per feature."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wardline.functions.cleaning import to_category
from wardline.functions.sql import literals, without_codegen, quote
from wardline.schema import OTHER, FeatureSet

ENCODED_COLUMN = "_encoded"


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes a row as an array of its numeric features (null where missing) followed by its category codes.

    A code is the 1-based index in the feature's vocabulary, or 0 for out-of-vocabulary values. No imputation or
    scaling is applied yet, so all folds can share one encoded table and strings are compared only once.
    """

    features: FeatureSet
    vocabulary: Mapping[str, tuple[str, ...]]

    @classmethod
    def covering(
        cls, features: FeatureSet, *vocabularies: Mapping[str, Iterable[str]]
    ) -> FeatureEncoder:
        """Build an encoder from the union of the given vocabularies for each categorical feature."""
        vocabulary = {
            name: tuple(
                dict.fromkeys(
                    level for vocab in vocabularies for level in vocab.get(name, ())
                )
            )
            for name in features.texts
        }
        return cls(features, vocabulary)

    @property
    def names(self) -> tuple[str, ...]:
        """Feature names in encoded array order."""
        return (*self.features.numbers, *self.features.texts)

    def apply(
        self, df: DataFrame, value_exprs: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Add the encoded feature array as ``ENCODED_COLUMN``.

        ``value_exprs`` maps features to SQL expressions and defaults to the columns of the same name. Features
        without an expression are treated as missing.
        """
        if value_exprs is None:
            value_exprs = {name: quote(name) for name in df.columns}
        numeric_exprs = (
            f"nanvl(double({value_exprs.get(name, 'NULL')}), NULL)"
            for name in self.features.numbers
        )
        code_exprs = (
            self._code_of(name, value_exprs.get(name, "NULL"))
            for name in self.features.texts
        )
        first, *rest = *numeric_exprs, *code_exprs
        return df.selectExpr(
            "*",
            f"array({', '.join([without_codegen(first), *rest])}) AS {ENCODED_COLUMN}",
        )

    def _code_of(self, name: str, expr: str) -> str:
        vocab = self.vocabulary[name]
        return (
            f"double(array_position(array({literals(vocab)}), {to_category(f'string({expr})')}))"
            if vocab
            else "0D"
        )

    def number(self, name: str) -> str:
        """Return a SQL expression that reads a numeric feature from an encoded row."""
        return f"get({ENCODED_COLUMN}, {self.names.index(name)})"

    def code(self, name: str) -> str:
        """Return a SQL expression that reads a categorical feature's code from an encoded row."""
        return f"int({self.number(name)})"

    def categories_by_code(self, name: str, kept: Iterable[str]) -> list[str]:
        """Return the category for each code, mapping categories not in ``kept`` to ``OTHER``."""
        kept = set(kept)
        return [
            OTHER,
            *(level if level in kept else OTHER for level in self.vocabulary[name]),
        ]
