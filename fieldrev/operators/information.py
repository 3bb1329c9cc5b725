"""Mutual information between discrete features and a binned numeric target."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Feature values are compared as tagged strings: "v" + value, and "n" for a
# missing value, so the tag can't collide with a real value and every join
# key is non-null.
MISSING = "n"
# Values on more rows than this take the limit of what chance adds.
FREQUENT = 200


def _value_key(col: str):
    return F.when(F.col(col).isNull(), F.lit(MISSING)).otherwise(F.concat(F.lit("v"), F.col(col).cast("string")))


def quantile_bins(df: DataFrame, col: str, bins: int = 10, accuracy: int = 10_000) -> DataFrame:
    """Adds ``<col>_bin``: the column's quantile bin, 0 to bins - 1.

    Edges come from one mergeable sketch; a value takes the number of inner
    edges it reaches.
    """
    edges = df.agg(
        F.percentile_approx(col, [i / bins for i in range(1, bins)], accuracy).alias("e")
    ).first()["e"] or []
    edges = sorted(set(float(e) for e in edges))
    b = F.lit(0)
    for e in edges:
        b = b + F.when(F.col(col) >= F.lit(e), 1).otherwise(0)
    return df.withColumn(f"{col}_bin", b)


def _expected_by_chance(a: Column, b: Column, n: Column) -> Column:
    """What a value on ``a`` rows and a bin of ``b`` rows add to the estimate if the two are unrelated.

    The number of rows they share is then hypergeometric.  Its weights follow
    from each other, so they are summed from the least possible overlap up;
    for frequent values the sum's well-known limit is used.
    """
    a, b, n = (x.cast("double") for x in (a, b, n))
    start = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("weights"), F.lit(0.0).alias("terms"))

    def step(sums: Column, k: Column) -> Column:
        k = k.cast("double")
        term = F.when(k > 0, k / n * F.log(n * k / (a * b))).otherwise(0.0)
        following = F.try_divide((a - k) * (b - k), (k + 1) * (n - a - b + k + 1))
        return F.struct(
            (sums["weight"] * F.coalesce(following, F.lit(0.0))).alias("weight"),
            (sums["weights"] + sums["weight"]).alias("weights"),
            (sums["terms"] + sums["weight"] * term).alias("terms"),
        )

    overlaps = F.sequence(F.greatest(a + b - n, F.lit(0.0)).cast("long"), F.least(a, b).cast("long"))
    exact = F.aggregate(overlaps, start, step, lambda sums: sums["terms"] / sums["weights"])
    return F.when(a <= FREQUENT, exact).otherwise((1 - a / n) * (1 - b / n) / (2 * n))


def mutual_information(df: DataFrame, features: list[str], target_bin: str) -> DataFrame:
    """(feature, mutual_information) in nats for each discrete feature, adjusted for chance.

    The plain estimate, sum p(x, y) ln(p(x, y) / (p(x) p(y))) over observed
    cells, favours features with many values: an id column tells every row
    apart and seems to know all.  What unrelated features with the same counts
    would score is therefore taken off, and the rest is scaled so that a
    feature that fixes the target keeps its full score.  Unrelated features
    score about 0, whatever their number of values.

    Only the grouping of rows by value matters, so text columns score the same
    as any one-to-one encoding of them, and a missing value is a category of
    its own.  Everything is computed from counts in a few aggregates; no cell
    list reaches the driver.
    """
    long = df.where(F.col(target_bin).isNotNull()).select(
        F.col(target_bin).alias("y"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), _value_key(c).alias("x")) for c in features])
        ).alias("kv"),
    ).select("kv.feature", "kv.x", "y")
    # Count cells first: a map-side partial aggregate, so a value shared by
    # every row (a constant column) never meets a join as raw rows.  Each
    # (feature, x) key then has at most one cell per target bin.
    cells = long.groupBy("feature", "x", "y").agg(F.count(F.lit(1)).alias("nxy"))
    px = cells.groupBy("feature", "x").agg(F.sum("nxy").alias("nx"))
    # One row for each feature and bin, with the feature's number of rows.
    py = cells.groupBy("feature", "y").agg(F.sum("nxy").alias("ny")).withColumn(
        "n", F.sum("ny").over(Window.partitionBy("feature"))
    )
    share = F.col("nxy") / F.col("n")
    found = (
        cells.join(px, ["feature", "x"]).join(py, ["feature", "y"])
        .groupBy("feature").agg(F.sum(share * F.log(share * F.col("n") * F.col("n") / (F.col("nx") * F.col("ny")))).alias("found"))
    )
    # Values with equal counts expect the same, so each count is worked out once.
    sizes = px.groupBy("feature", "nx").agg(F.count(F.lit(1)).alias("values"))
    chance = sizes.join(py, "feature").groupBy("feature").agg(
        F.sum(F.col("values") * _expected_by_chance(F.col("nx"), F.col("ny"), F.col("n"))).alias("chance")
    )
    most = py.groupBy("feature").agg(F.sum(-F.col("ny") / F.col("n") * F.log(F.col("ny") / F.col("n"))).alias("most"))
    room = F.col("most") - F.col("chance")
    score = F.when(room > 1e-9, F.greatest((F.col("found") - F.col("chance")) / room * F.col("most"), F.lit(0.0))).otherwise(0.0)
    return found.join(chance, "feature").join(most, "feature").select("feature", score.alias("mutual_information"))
