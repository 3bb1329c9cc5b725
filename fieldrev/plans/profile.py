"""Table profiles and approximate statistics for very large inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrev.functions import fiscal_month
from fieldrev.operators.allocation import FACT_MEASURES
from fieldrev.operators.profiling import describe, table_profile as profile_one
from fieldrev.plans.tickets import ticket_fact_monthly
from fieldrev.sources import read_table

RAW_TABLES = ["field_tickets", "journal_intervals", "ledger_lines", "cell_capacity"]


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column-by-column profile of the four raw tables."""
    parts = [profile_one(read_table(spark, data_dir, t), t) for t in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts)


def fact_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the ticket fact's numeric columns."""
    return describe(ticket_fact_monthly(spark, data_dir), FACT_MEASURES)


def ticket_value_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of net value per geounit.

    A mergeable sketch per geounit with rank error at most n / accuracy.
    """
    rows = read_table(spark, data_dir, "field_tickets").where(
        F.col("geounit").isNotNull() & F.col("net_value").isNotNull()
    )
    q = F.percentile_approx("net_value", [0.25, 0.5, 0.75, 0.9], accuracy)
    out = rows.groupBy("geounit").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select(
        "geounit", "n", *[F.col("q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])]
    )


def distinct_wells_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Ticket rows and an estimate of distinct wells per geounit and fiscal month.

    HyperLogLog++ with a 1 % relative standard deviation: fixed memory per
    group whatever the number of wells.
    """
    rows = read_table(spark, data_dir, "field_tickets").select(
        "geounit", fiscal_month("end_ts").alias("fiscal_month"), "well_name"
    ).where(F.col("geounit").isNotNull() & F.col("fiscal_month").isNotNull())
    return rows.groupBy("geounit", "fiscal_month").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.approx_count_distinct("well_name", rsd).alias("wells"),
    )
