"""Joins that stay balanced when one key holds a large share of the rows.

A plain shuffle join sends every row of a key to one task, so a key with a
third of all rows makes one task do a third of the work.  The helpers here
find the heavy keys from a per-key count that is cheap to compute (a
mergeable aggregate with a map-side partial step) and route their rows
through a broadcast join, whose size is bounded by construction: a key is
heavy only when it holds more than ``1 / max_hot_keys`` of the rows, so at
most ``max_hot_keys`` keys qualify.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_HOT_KEYS = 256


def hot_keys(
    key_counts: DataFrame,
    key: str,
    count_col: str,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
) -> DataFrame:
    """Keys whose count exceeds ``1 / max_hot_keys`` of all counted rows.

    At most ``max_hot_keys`` keys can qualify, which bounds what is later
    broadcast.  The total is a scalar subquery, so the plan stays lazy.
    """
    total = key_counts.select(F.sum(count_col)).scalar()
    return key_counts.where(F.col(count_col) * F.lit(max_hot_keys) > total).select(key)


def split_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    heavy: DataFrame,
) -> DataFrame:
    """Left join of ``lookup`` (one row per key) onto ``rows``.

    Rows of heavy keys meet a broadcast copy of the heavy part of the lookup
    table, without a shuffle; the other rows take an ordinary shuffle join in
    which no key is heavy.  The result equals ``rows.join(lookup, key,
    'left')``.
    """
    heavy = heavy.select(key).distinct()
    heavy_lookup = heavy.join(lookup, key, "left")
    heavy_part = rows.join(F.broadcast(heavy_lookup), key, "inner")
    light_rows = rows.join(F.broadcast(heavy), key, "left_anti")
    light_part = light_rows.join(lookup, key, "left")
    return heavy_part.unionByName(light_part)
