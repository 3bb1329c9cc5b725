"""Ticket revenue per geounit and fiscal month maintained while tickets arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldrev.functions import fiscal_month
from fieldrev.functions.stats import MONEY
from fieldrev.sources.schemas import FIELD_TICKETS
from fieldrev.streaming.partials import read_partials, start_partials_stream


def revenue_partial(tickets: DataFrame) -> DataFrame:
    """Exact decimal revenue sums of one batch per (geounit, fiscal month)."""
    rows = tickets.select("geounit", fiscal_month("end_ts").alias("fiscal_month"), "net_value").where(
        F.col("geounit").isNotNull() & F.col("fiscal_month").isNotNull()
    )
    return rows.groupBy("geounit", "fiscal_month").agg(
        F.coalesce(F.sum(F.col("net_value").cast(MONEY)), F.lit(0)).cast("decimal(38,8)").alias("revenue")
    )


def merge_revenue(partials: DataFrame) -> DataFrame:
    """Combine several partials of the same (geounit, fiscal month)."""
    return partials.groupBy("geounit", "fiscal_month").agg(F.sum("revenue").cast("decimal(38,8)").alias("revenue"))


def start_revenue_stream(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    merge_every: int = 64,
) -> StreamingQuery:
    """Stream ticket files in any order; rows of any fiscal month are kept."""
    return start_partials_stream(
        spark, source_dir, FIELD_TICKETS, state_dir, revenue_partial, merge_revenue,
        max_files_per_trigger, available_now, merge_every,
    )


def revenue_now(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current revenue per (geounit, fiscal month) from all tickets so far."""
    return merge_revenue(read_partials(spark, state_dir)).withColumn("revenue", F.col("revenue").cast("double"))
