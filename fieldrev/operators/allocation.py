"""Spreading operating days over ticket rows, and the monthly ticket fact.

Every ticket row of an activity gets the activity's operating days divided
by the activity's number of ticket rows, not weighted by revenue.  A share
becomes cell-months by dividing it by the length of the calendar month that
labels the ticket's fiscal month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldrev.functions import days_in_month, fiscal_month
from fieldrev.functions.stats import MONEY
from fieldrev.operators.cleaning import UNKNOWN
from fieldrev.operators.skew import hot_keys, split_lookup_join

# Grouping keys of the monthly ticket fact, in output order.
FACT_DIMENSIONS = [
    "geounit", "country", "job_group", "job_type", "billing_account", "rig_name",
    "rig_type", "rig_environment", "well_type", "well_environment",
]
FACT_KEYS = ["fiscal_month", *FACT_DIMENSIONS]
FACT_MEASURES = ["unique_well_count", "tickets_revenue", "operating_days", "operating_cellmonth"]
FACT_COLUMNS = [*FACT_KEYS, *FACT_MEASURES]


def with_fiscal_month(tickets: DataFrame) -> DataFrame:
    """Adds ``fiscal_month`` from ``end_ts``."""
    return tickets.withColumn("fiscal_month", fiscal_month("end_ts"))


def ticket_rows_per_activity(cleaned: DataFrame) -> DataFrame:
    """(activity_id, ticket_rows) over every cleaned row, repeats included."""
    return cleaned.groupBy("activity_id").agg(F.count(F.lit(1)).alias("ticket_rows"))


def activity_shares(row_counts: DataFrame, activity_days: DataFrame) -> DataFrame:
    """(activity_id, days_per_row) for activities that have journal days.

    'Unknown' stands for a missing activity and never receives days.
    """
    days = activity_days.select("activity_id", "operating_days").where(
        F.col("activity_id") != F.lit(UNKNOWN)
    )
    return row_counts.join(days, "activity_id", "inner").select(
        "activity_id",
        (F.col("operating_days").cast("double") / F.col("ticket_rows")).alias("days_per_row"),
    )


def allocate_days(
    cleaned: DataFrame,
    activity_days: DataFrame,
    max_hot_keys: int = 256,
) -> DataFrame:
    """Row-level allocation: each cleaned ticket row with its share of days.

    Adds ``fiscal_month``, ``operating_days`` (null when the activity has no
    journal days) and ``operating_cellmonth``.  Heavy activities join a
    broadcast copy of their shares so that no task receives all of their
    rows.
    """
    counts = ticket_rows_per_activity(cleaned)
    shares = activity_shares(counts, activity_days)
    heavy = hot_keys(counts, "activity_id", "ticket_rows", max_hot_keys)
    rows = with_fiscal_month(cleaned)
    joined = split_lookup_join(rows, shares, "activity_id", heavy)
    return joined.withColumn("operating_days", F.col("days_per_row")).withColumn(
        "operating_cellmonth",
        F.try_divide(F.col("operating_days"), days_in_month("fiscal_month").cast("double")),
    ).drop("days_per_row")


def ticket_fact(cleaned: DataFrame, activity_days: DataFrame) -> DataFrame:
    """The monthly ticket fact, one row per fiscal month and ten dimensions.

    Rows are first reduced, map-side, to one row per (fact group, activity,
    well); only then are the per-activity shares joined, so a hot activity
    contributes a handful of pre-aggregated rows instead of all its ticket
    rows.  What is still heavy takes its share from a small broadcast table
    and is dealt evenly over the join's tasks.  Revenue is summed exactly.  Rows without a
    fiscal month are dropped after the shares are computed, so their share
    of the days is lost, as is their revenue.
    """
    counts = ticket_rows_per_activity(cleaned)
    shares = activity_shares(counts, activity_days)
    rows = with_fiscal_month(cleaned).where(F.col("fiscal_month").isNotNull())
    per_activity = rows.groupBy(*FACT_KEYS, "activity_id", "well_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("net_value").cast(MONEY)).alias("revenue"),
    )
    heavy = hot_keys(counts, "activity_id", "ticket_rows").join(shares, "activity_id", "left").select(
        F.col("activity_id").alias("heavy_id"), F.col("days_per_row").alias("heavy_days")
    )
    # A heavy row looks up a key of its own that no share has.
    own_key = F.concat(F.lit("\0"), F.xxhash64(*FACT_KEYS, "well_name").cast("string"))
    with_days = (
        per_activity.join(F.broadcast(heavy), F.col("activity_id") == F.col("heavy_id"), "left")
        .withColumn("activity_id", F.when(F.col("heavy_id").isNotNull(), own_key).otherwise(F.col("activity_id")))
        .join(shares, "activity_id", "left")
        .withColumn("days", F.col("n") * F.coalesce("heavy_days", "days_per_row"))
    )
    fact = with_days.groupBy(*FACT_KEYS).agg(
        F.count_distinct("well_name").alias("unique_well_count"),
        F.sum("revenue").cast("double").alias("tickets_revenue"),
        F.coalesce(F.sum("days"), F.lit(0.0)).alias("operating_days"),
    )
    return fact.withColumn(
        "operating_cellmonth",
        F.col("operating_days") / days_in_month("fiscal_month").cast("double"),
    ).select(*FACT_COLUMNS)


def zero_revenue_groups(fact: DataFrame) -> DataFrame:
    """Fact rows whose revenue is exactly 0."""
    return fact.where(F.col("tickets_revenue") == 0)


def revenue_audit(cleaned: DataFrame, fact: DataFrame) -> DataFrame:
    """One row: revenue before and after grouping and whether it is conserved.

    Both totals come from one aggregate over the union of the two inputs, so
    the check is a single lazy job.  The difference is the revenue of rows
    that had no fiscal month.
    """
    money = MONEY
    before = cleaned.select(
        F.col("net_value").cast(money).alias("b"), F.lit(None).cast(money).alias("a")
    )
    after = fact.select(
        F.lit(None).cast(money).alias("b"), F.col("tickets_revenue").cast(money).alias("a")
    )
    totals = before.unionByName(after).agg(
        F.coalesce(F.sum("b"), F.lit(0)).cast("double").alias("revenue_before"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("double").alias("revenue_after"),
    )
    diff = F.col("revenue_before") - F.col("revenue_after")
    larger = F.greatest(F.abs("revenue_before"), F.abs("revenue_after"))
    return totals.select(
        "revenue_before",
        "revenue_after",
        diff.alias("difference"),
        ((F.abs(diff) <= F.lit(1e-9) * larger)).alias("conserved"),
    )
