"""Text corpus preparation for language-model training: filtering, scoring, deduplication, mixing and packing.

Operators take DataFrames and select only the columns they need, so extra columns never collide with internal ones.
``jobs`` applies them to the tables in a data directory. Nothing else in the library depends on this package.
"""
