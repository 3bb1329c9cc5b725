"""Grouped totals, frequencies and per-group statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldrev.functions.stats import MONEY


def monthly_totals(df: DataFrame, keys: list[str], measures: dict[str, str], exact_money: set | None = None) -> DataFrame:
    """Sum each measure by ``keys``; rows with a null key are left out.

    ``measures`` maps output name to input column.  Sums skip nulls and are
    0 when every value is null.  Columns in ``exact_money`` are summed as
    decimals, which makes the total independent of row order.
    """
    exact_money = exact_money or set()
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    aggs = []
    for out, src in measures.items():
        value = F.col(src).cast(MONEY) if out in exact_money else F.col(src)
        aggs.append(F.coalesce(F.sum(value), F.lit(0)).cast("double").alias(out))
    return present.groupBy(*keys).agg(*aggs)


def value_counts(df: DataFrame, col: str, count_name: str = "count", pct_name: str = "percentage") -> DataFrame:
    """Frequency of each non-null value with its share of **all** rows.

    The share is rounded to 2 decimals with halves to even.  The row total
    is a scalar subquery computed once.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    return counts.withColumn(
        pct_name, F.bround(F.col(count_name) * F.lit(100.0) / total, 2)
    )


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col``; a missing value counts as one value."""
    return df.select(col).distinct()


def ranked(df: DataFrame, order: list, rank_name: str = "rank", limit: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... in ``order`` and keep the first ``limit``.

    With a limit Spark plans a top-k (``TakeOrderedAndProject``) that keeps
    only ``limit`` rows per task, so no task sorts the whole input.
    """
    head = df.orderBy(*order)
    if limit is not None:
        head = head.limit(limit)
    # The head is at most ``limit`` rows (or a small grouped result), so the
    # unpartitioned numbering window sees few rows.
    w = Window.orderBy(*order)
    return head.withColumn(rank_name, F.row_number().over(w).cast("int"))


def group_stats(df: DataFrame, key: str, value: str, scale: int | None = None) -> DataFrame:
    """Mean, exact median, min and max of ``value`` per ``key``.

    Uses Spark's exact ``median``, which keeps one counter per distinct value
    of a group: right for groups of bounded size such as the months of a
    geounit.  For groups that grow with the data use
    :func:`fieldrev.operators.profiling.grouped_summary`.
    """
    stats = df.groupBy(key).agg(
        F.avg(value).alias("mean"),
        F.median(value).alias("median"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
    if scale is not None:
        stats = stats.select(key, *[F.bround(c, scale).alias(c) for c in ["mean", "median", "min", "max"]])
    return stats


def money_stats(df: DataFrame, key: str, value: str, scale: int = 2) -> DataFrame:
    """Mean, exact median, min and max of two-decimal amounts per ``key``.

    Computed in decimal arithmetic, so a median that falls exactly on a half
    cent rounds half to even the same way every time.  Meant for series of
    bounded length, such as one value per month of a geounit: the median
    sorts each group's values in one array.
    """
    money = F.col(value).cast("decimal(38,2)")
    grouped = df.where(F.col(value).isNotNull()).groupBy(key).agg(
        F.avg(money).alias("mean"),
        F.array_sort(F.collect_list(money)).alias("sorted"),
        F.min(money).alias("min"),
        F.max(money).alias("max"),
    )
    n = F.size("sorted")
    lower = F.element_at("sorted", F.floor((n - 1) / 2).cast("int") + 1)
    upper = F.element_at("sorted", F.floor(n / 2).cast("int") + 1)
    median = (lower + upper) / F.lit(2)
    return grouped.select(
        key,
        *[
            F.bround(c, scale).cast("double").alias(name)
            for c, name in [(F.col("mean"), "mean"), (median, "median"), (F.col("min"), "min"), (F.col("max"), "max")]
        ],
    )
