"""Train / validation / test splits that are exact and stable under repartitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# So many that the rows of one bucket are few, and their counts still fit the driver.
_HASH_BUCKETS = 1 << 16
_UNIT = float(1 << 53)


def date_split(df: DataFrame, col: str, parts: list[tuple[str, object, object]]) -> DataFrame:
    """Label rows by inclusive date ranges; rows outside every range are dropped.

    ``parts`` is a list of (label, first, last); ``last`` may be None.
    """
    label = None
    for name, first, last in parts:
        cond = F.col(col) >= F.lit(first)
        if last is not None:
            cond = cond & (F.col(col) <= F.lit(last))
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return df.withColumn("split", label).where(F.col("split").isNotNull())


def hash_uniform(seed: int, *cols) -> F.Column:
    """A value in [0, 1) from a seeded hash of ``cols``: the same for the same
    row whatever the partitioning, and independent of the row's values
    otherwise."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_UNIT)


def random_split(df: DataFrame, key: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``split``: 'test' with probability ``test_fraction``, else 'train'."""
    u = hash_uniform(seed, F.col(key))
    return df.withColumn("split", F.when(u < F.lit(test_fraction), "test").otherwise("train"))


def ordered_split(
    df: DataFrame,
    order_col: str,
    keys: list[str],
    fraction: float = 0.8,
    first: str = "fit",
    rest: str = "valid",
) -> DataFrame:
    """The earliest ``floor(fraction * n)`` rows by ``order_col`` get ``first``.

    Exact without a global window: counts per ``order_col`` value locate the
    boundary value; inside it, rows are spread over hash buckets whose
    counts locate one boundary bucket; only that bucket is numbered, in
    ``keys`` order.  The counts are small tables (one row per date, one per
    bucket) and are read on the driver.
    """
    per_value = df.groupBy(order_col).agg(F.count(F.lit(1)).alias("c")).orderBy(order_col).collect()
    cut = int(fraction * sum(row["c"] for row in per_value))
    before, boundary, need = 0, None, 0
    for row in per_value:
        if before + row["c"] > cut:
            boundary, need = row[order_col], cut - before
            break
        before += row["c"]
    if boundary is None:
        return df.withColumn("part", F.lit(first))
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(_HASH_BUCKETS))
    inside = df.where(F.col(order_col) == F.lit(boundary)).withColumn("_b", bucket)
    per_bucket = inside.groupBy("_b").agg(F.count(F.lit(1)).alias("c")).orderBy("_b").collect()
    taken, cut_bucket, need_in_bucket = 0, None, 0
    for row in per_bucket:
        if taken + row["c"] > need:
            cut_bucket, need_in_bucket = row["_b"], need - taken
            break
        taken += row["c"]
    w = Window.partitionBy("_b").orderBy(*keys)
    numbered = inside.where(F.col("_b") == F.lit(cut_bucket)).withColumn("_rn", F.row_number().over(w))
    boundary_rows = inside.where(F.col("_b") != F.lit(cut_bucket)).withColumn(
        "part", F.when(F.col("_b") < F.lit(cut_bucket), F.lit(first)).otherwise(F.lit(rest))
    ).drop("_b").unionByName(
        numbered.withColumn(
            "part", F.when(F.col("_rn") <= F.lit(need_in_bucket), F.lit(first)).otherwise(F.lit(rest))
        ).drop("_b", "_rn")
    )
    others = df.where(F.col(order_col) != F.lit(boundary)).withColumn(
        "part", F.when(F.col(order_col) < F.lit(boundary), F.lit(first)).otherwise(F.lit(rest))
    )
    return others.unionByName(boundary_rows)
