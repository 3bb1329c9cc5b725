"""Profiles, summary statistics, histograms and density curves.

Exact quantiles are found without gathering a column in one place.  Values
are first collapsed to (value, count) pairs, so a value repeated a billion
times is one row.  The pairs are counted in cells of values that agree in
their leading bits; running counts over the cells tell which of them hold the
wanted ranks, and only the values in those are ranked one by one.  All of it
comes from one reading of the input.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

SUMMARY_COLUMNS = ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]
SUMMARY_PROBS = [0.25, 0.5, 0.75]
DEFAULT_ACCURACY = 1 << 14


def _leading_bits(v: Column, accuracy: int) -> Column:
    """``v`` rounded to at most ``accuracy`` steps for each doubling; never falls as ``v`` rises.

    The sum and difference with a multiple of ``v`` push its last bits out.
    Numbers near the end of the range, infinities and NaN stay as they are.
    """
    scaled = v * F.lit(float(2 ** (54 - accuracy.bit_length()) + 1))
    return F.coalesce(F.when(F.abs(v) > 1e290, v).otherwise(scaled - (scaled - v)), F.lit(0.0))


def _summary_with_quantiles(
    long: DataFrame, keys: list[str], value: str, probs: list[float], accuracy: int, few_groups: bool
) -> DataFrame:
    """``keys``, count, mean, std, min, max and ``q<i>`` for each probability."""
    # A struct is never null and compares equal where its fields are both null.
    v = long.select(F.struct(*keys).alias("group"), F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    pairs = v.groupBy("group", "v").agg(F.count(F.lit(1)).alias("c")).withColumn("cell", _leading_bits(F.col("v"), accuracy))
    # Sums of distances from the cell keep their digits where sums of squares would not.
    off = F.col("v") - F.col("cell")
    cells = pairs.groupBy("group", "cell").agg(
        F.sum("c").alias("in_cell"), F.sum(F.col("c") * off).alias("off"), F.sum(F.col("c") * off * off).alias("off2"),
        F.min("v").alias("least"), F.max("v").alias("most"),
    )
    whole = Window.partitionBy("group")
    so_far = whole.orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gap = F.col("mean") - F.col("cell")
    cells = (
        cells.withColumn("upto", F.sum("in_cell").over(so_far))
        .withColumn("count", F.sum("in_cell").over(whole))
        .withColumn("mean", F.sum(F.col("in_cell") * F.col("cell") + F.col("off")).over(whole) / F.col("count"))
        .withColumn("squares", F.sum(F.col("off2") - 2 * gap * F.col("off") + F.col("in_cell") * gap * gap).over(whole))
        .withColumn("min", F.min("least").over(whole))
        .withColumn("max", F.max("most").over(whole))
    )
    # The 0-based ranks on either side of each quantile.
    places = [F.lit(float(p)) * (F.col("count") - 1) for p in probs]
    ranks = [r for at in places for r in (F.floor(at), F.ceil(at))]
    holds = lambda rank, size: (rank < F.col("upto")) & (rank >= F.col("upto") - F.col(size))
    wanted = cells.where(reduce(or_, [holds(r, "in_cell") for r in ranks]))
    wanted = wanted.select("group", "cell", (F.col("upto") - F.col("in_cell")).alias("below"), "count", "mean", "squares", "min", "max")
    within = Window.partitionBy("group", "cell").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = pairs.join(F.broadcast(wanted) if few_groups else wanted, ["group", "cell"]).withColumn(
        "upto", F.col("below") + F.sum("c").over(within)
    )
    found = ranked.groupBy("group", "count", "mean", "squares", "min", "max").agg(
        *[F.max(F.when(holds(r, "c"), F.col("v"))).alias(f"at{i}") for i, r in enumerate(ranks)]
    )
    lower, upper = ([F.col(f"at{2 * i + side}") for i in range(len(probs))] for side in (0, 1))
    return found.select(
        *[F.col("group")[k].alias(k) for k in keys],
        "count",
        "mean",
        F.when(F.col("count") >= 2, F.sqrt(F.greatest("squares", F.lit(0.0)) / (F.col("count") - 1))).alias("std"),
        "min",
        "max",
        *[
            F.when(lo == hi, lo).otherwise(lo + (at - F.floor(at)) * (hi - lo)).alias(f"q{i}")
            for i, (at, lo, hi) in enumerate(zip(places, lower, upper))
        ],
    )


def exact_quantiles(
    long: DataFrame, keys: list[str], value: str, probs: list[float],
    accuracy: int = DEFAULT_ACCURACY, few_groups: bool = True,
) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per group of ``keys``.

    Returns one row per group with a column ``q<i>`` per probability, the
    value at position ``p * (n - 1)`` of the group's sorted non-null values,
    interpolating between neighbours (values 1, 2, 3, 4 give 1.75, 2.5 and
    3.25 for the quartiles).  Null keys form a group; groups without a value
    are left out.

    ``accuracy`` is the most cells for each doubling of the values.  A row for each group and wanted rank is broadcast; where
    ``keys`` have as many values as the data has rows, unset ``few_groups``.
    """
    out = _summary_with_quantiles(long, keys, value, probs, accuracy, few_groups)
    return out.select(*keys, *[f"q{i}" for i in range(len(probs))])


def to_long(df: DataFrame, cols: list[str], name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """Stack the listed columns into (name, value) rows as doubles."""
    return df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("n"), F.col(c).cast("double").alias("x"))
                    for c in cols
                ]
            )
        ).alias("kv")
    ).select(F.col("kv.n").alias(name_col), F.col("kv.x").alias(value_col))


def grouped_summary(long: DataFrame, keys: list[str], value: str) -> DataFrame:
    """count, mean, std (n - 1), min, quartiles and max of ``value`` per group; groups should be few."""
    out = _summary_with_quantiles(long, keys, value, SUMMARY_PROBS, DEFAULT_ACCURACY, few_groups=True)
    return out.withColumnsRenamed({"q0": "p25", "q1": "p50", "q2": "p75"}).select(*keys, *SUMMARY_COLUMNS)


def describe(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Summary statistics, one row per numeric column.

    Quartiles interpolate linearly between order statistics, unlike
    ``DataFrame.summary``.
    """
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    return grouped_summary(to_long(df, cols), ["column_name"], "value")


def null_counts(df: DataFrame) -> DataFrame:
    """(column_name, null_count) for every column, from one aggregate pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    return counts.selectExpr(f"stack({len(df.columns)}, {stack}) AS (column_name, null_count)")


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: type, row count, nulls and exact distinct values.

    One pass over the table: every row is stacked into (column, value)
    pairs, which a map-side partial aggregate collapses to one row per
    distinct pair and column with its count; a second aggregate over those
    gives, per column, the rows, the nulls and the distinct non-null
    values.
    """
    fields = df.schema.fields
    # Adding 0 turns -0.0 into 0.0, which is the same number but another text.
    value = lambda f: F.col(f.name) + F.lit(0.0) if f.dataType.typeName() in ("double", "float") else F.col(f.name)
    pairs = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f.name).alias("column_name"), value(f).cast("string").alias("v"))
                    for f in fields
                ]
            )
        ).alias("kv")
    ).select("kv.column_name", "kv.v")
    per_value = pairs.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("c"))
    per_column = per_value.groupBy("column_name").agg(
        F.sum("c").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("c"))), F.lit(0)).alias("null_count"),
        F.count("v").alias("distinct_count"),
    )
    meta = df.sparkSession.createDataFrame(
        [(f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "column_name string, ordinal int, data_type string",
    )
    return meta.join(F.broadcast(per_column), "column_name", "left").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "ordinal",
        "data_type",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce("null_count", F.lit(0)).cast("bigint").alias("null_count"),
        (F.coalesce("row_count", F.lit(0)) - F.coalesce("null_count", F.lit(0))).cast("bigint").alias("non_null_count"),
        F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
    )


def auto_histogram(values: DataFrame, value: str) -> DataFrame:
    """Equal-width histogram with the automatic Sturges / Freedman-Diaconis width.

    The width is the smaller of (max - min) / (log2 n + 1) and
    2 IQR n^(-1/3) (Sturges alone when IQR is 0).  Bins are closed on the
    left and open on the right except the last, which also holds the
    maximum; empty bins are listed.  When all values are equal there is one
    bin from min - 0.5 to max + 0.5.  The statistics are one scalar row; the
    bin list is generated by ``range`` on the executors.
    """
    x = values.select(F.col(value).cast("double").alias("x")).where(F.col("x").isNotNull())
    row = describe(x).first()
    spark = values.sparkSession
    schema = "bin int, lower double, upper double, count bigint"
    if row is None:
        return spark.createDataFrame([], schema)
    n, lo, hi = row["count"], row["min"], row["max"]
    if lo == hi:
        return spark.createDataFrame([(0, lo - 0.5, hi + 0.5, int(n))], schema)
    iqr = row["p75"] - row["p25"]
    sturges = (hi - lo) / (math.log2(n) + 1.0)
    width = sturges if iqr <= 0 else min(sturges, 2.0 * iqr * n ** (-1.0 / 3.0))
    bins = max(1, math.ceil((hi - lo) / width))
    step = (hi - lo) / bins
    idx = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(step)).cast("int"), F.lit(bins - 1))
    counts = x.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    edges = spark.range(bins).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + F.col("id") * F.lit(step)).alias("lower"),
        F.when(F.col("id") == bins - 1, F.lit(hi)).otherwise(F.lit(lo) + (F.col("id") + 1) * F.lit(step)).alias("upper"),
    )
    return edges.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


def gaussian_kde(values: DataFrame, value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced points over the data range.

    Bandwidth is Scott's rule, s n^(-1/5) with the sample deviation s.  Values
    are collapsed to (value, count) pairs and each pair adds its weight to
    every grid point in one generator step followed by a partial aggregate,
    so every task ships only ``points`` partial sums.  Density is null on
    every point when all values are equal or there are fewer than two.
    """
    x = values.select(F.col(value).cast("double").alias("x")).where(F.col("x").isNotNull())
    row = x.agg(
        F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"),
        F.stddev_samp("x").alias("s"),
    ).first()
    n, lo, hi, s = row["n"], row["lo"], row["hi"], row["s"]
    spark = values.sparkSession
    if not n:
        return spark.createDataFrame([], "point int, x double, density double")
    step = (hi - lo) / (points - 1) if points > 1 else 0.0
    grid = spark.range(points).select(
        F.col("id").cast("int").alias("point"), (F.lit(lo) + F.col("id") * F.lit(step)).alias("x")
    )
    if n < 2 or not s or hi == lo:
        return grid.withColumn("density", F.lit(None).cast("double"))
    h = s * n ** (-0.2)
    norm = 1.0 / (n * h * math.sqrt(2.0 * math.pi))
    pairs = x.groupBy("x").agg(F.count(F.lit(1)).alias("c"))
    spread = pairs.select(
        "x", "c", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    ).select(
        "point",
        (F.col("c") * F.exp(-F.pow(F.lit(lo) + F.col("point") * F.lit(step) - F.col("x"), 2) / F.lit(2.0 * h * h))).alias("w"),
    )
    dens = spread.groupBy("point").agg((F.sum("w") * F.lit(norm)).alias("density"))
    return grid.join(dens, "point", "left").select("point", "x", "density")
