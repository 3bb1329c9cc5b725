"""Preparing text for language-model training: filters, deduplication, scoring and packing.

Every module holds one operator that takes and returns DataFrames, and a
thin query of ``(spark, data_dir)`` that applies it to a whole table.
Nothing else in the package imports this subpackage.
"""
