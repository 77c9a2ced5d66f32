"""Reusable row-level expressions.

Apart from ``verdicts``, these functions take and return Spark SQL strings. Encounter tables have fifty columns, and
one ``selectExpr`` call passes a whole projection to Spark, whereas the equivalent ``Column`` tree needs thousands of
JVM calls. Values and column names that come from data are always escaped with ``sql.literal`` and ``sql.quote``.
"""
