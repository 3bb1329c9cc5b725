"""The activity-grain audit: activities spread over several detail groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrev.functions import fiscal_month
from fieldrev.functions.stats import MONEY
from fieldrev.operators.aggregates import ranked
from fieldrev.operators.skew import hot_keys, split_lookup_join
from fieldrev.sources import read_table

DETAIL_KEYS = [
    "fiscal_month", "geounit", "country", "activity_id", "rig_name", "rig_type",
    "well_type", "well_environment", "billing_account", "rig_environment",
]


def detail_groups(tickets: DataFrame) -> DataFrame:
    """Revenue and distinct wells per detail key, from uncleaned tickets.

    Rows with a null in any key are left out; null wells are not counted.
    """
    rows = tickets.withColumn("fiscal_month", fiscal_month("end_ts")).dropna(subset=DETAIL_KEYS)
    return rows.groupBy(*DETAIL_KEYS).agg(
        F.coalesce(F.sum(F.col("net_value").cast(MONEY)), F.lit(0)).cast("double").alias("revenue"),
        F.count_distinct("well_name").alias("well_count"),
    )


def ticket_detail_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket revenue and wells per month, place, activity, rig, well and account."""
    return detail_groups(read_table(spark, data_dir, "field_tickets"))


def detail_rows_per_activity(detail: DataFrame) -> DataFrame:
    return detail.groupBy("activity_id").agg(F.count(F.lit(1)).alias("detail_rows"))


def activity_grain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every detail row of an activity that occurs in two or more detail rows."""
    detail = ticket_detail_groups(spark, data_dir)
    counts = detail_rows_per_activity(detail)
    spread = counts.where(F.col("detail_rows") >= 2)
    heavy = hot_keys(counts, "activity_id", "detail_rows")
    return split_lookup_join(detail, spread, "activity_id", heavy).where(
        F.col("detail_rows").isNotNull()
    ).select(*DETAIL_KEYS, "revenue", "well_count", "detail_rows")


def activity_grain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many activities are spread over several detail rows, and how many rows they have."""
    spread = detail_rows_per_activity(ticket_detail_groups(spark, data_dir)).where("detail_rows >= 2")
    return spread.agg(
        F.count(F.lit(1)).alias("activities"), F.coalesce(F.sum("detail_rows"), F.lit(0)).alias("detail_rows")
    )


def detail_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values in each column of the detail table."""
    from fieldrev.operators.profiling import null_counts

    return null_counts(ticket_detail_groups(spark, data_dir))


def top_activities(detail: DataFrame, k: int = 10) -> DataFrame:
    counts = detail_rows_per_activity(detail)
    return ranked(counts, [F.desc("detail_rows"), F.asc("activity_id")], limit=k).select(
        "rank", "activity_id", "detail_rows"
    )


def detail_top_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten activities in the most detail groups."""
    return top_activities(ticket_detail_groups(spark, data_dir))


def mode_activity_detail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All detail rows of the activity in the most detail groups."""
    detail = ticket_detail_groups(spark, data_dir)
    mode = top_activities(detail, 1).select("activity_id")
    # One row, so the broadcast is bounded.
    return detail.join(F.broadcast(mode), "activity_id", "left_semi").select(*DETAIL_KEYS, "revenue", "well_count")


def detail_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the detail table's revenue and well counts."""
    from fieldrev.operators.profiling import describe

    return describe(ticket_detail_groups(spark, data_dir), ["revenue", "well_count"])
