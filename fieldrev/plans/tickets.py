"""Ticket jobs: cleaning, fiscal months, day allocation and the monthly fact."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrev.functions.stats import MONEY
from fieldrev.operators.allocation import (
    FACT_COLUMNS,
    allocate_days,
    revenue_audit,
    ticket_fact,
    with_fiscal_month,
    zero_revenue_groups,
)
from fieldrev.operators.cleaning import clean_tickets, remaining_nulls
from fieldrev.operators.intervals import operating_days
from fieldrev.sources import read_table, write_table

CLEANED_COLUMNS = [
    "ticket_id", "geounit", "country", "job_group", "job_type", "activity_id",
    "booking_status", "well_name", "rig_name", "rig_type", "well_type",
    "well_environment", "billing_account", "ticket_status", "rig_environment",
    "well_geometry", "start_ts", "end_ts", "net_value",
]


def tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "field_tickets")


def cleaned_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_tickets(tickets(spark, data_dir))


def ticket_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ticket row with missing text as 'Unknown' and missing value as 0."""
    return cleaned_tickets(spark, data_dir).select(*CLEANED_COLUMNS)


def ticket_fiscal_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw ticket row with the fiscal month of its end time."""
    return with_fiscal_month(tickets(spark, data_dir)).select(
        "ticket_id", "activity_id", "geounit", "start_ts", "end_ts", "net_value", "fiscal_month"
    )


def activity_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return operating_days(read_table(spark, data_dir, "journal_intervals"))


def ticket_day_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned ticket row with its even share of the activity's days."""
    rows = allocate_days(cleaned_tickets(spark, data_dir), activity_days(spark, data_dir))
    return rows.select(
        "ticket_id", "activity_id", "geounit", "fiscal_month", "net_value",
        "operating_days", "operating_cellmonth",
    )


def ticket_fact_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly ticket fact over the whole ticket and journal tables."""
    return ticket_fact(cleaned_tickets(spark, data_dir), activity_days(spark, data_dir))


def ticket_revenue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue before and after building the fact; the gap is rows without a month."""
    cleaned = cleaned_tickets(spark, data_dir)
    return revenue_audit(cleaned, ticket_fact(cleaned, activity_days(spark, data_dir)))


def zero_revenue_fact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact groups whose summed revenue is exactly zero."""
    return zero_revenue_groups(ticket_fact_monthly(spark, data_dir))


def revenue_check(fact: DataFrame, geounit: str = "APG", year: int = 2022, month: int = 11) -> DataFrame:
    """One row: the fact revenue of one geounit in one fiscal month (0 if none)."""
    first = dt.date(year, month, 1)
    picked = fact.where(
        (F.col("geounit") == F.lit(geounit)) & (F.col("fiscal_month") == F.lit(first))
    )
    return picked.agg(
        F.coalesce(F.sum(F.col("tickets_revenue").cast(MONEY)), F.lit(0))
        .cast("double")
        .alias("tickets_revenue")
    ).select(
        F.lit(geounit).alias("geounit"),
        F.lit(first).alias("fiscal_month"),
        "tickets_revenue",
    )


def geounit_month_revenue_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """APG's fact revenue in fiscal month 2022-11."""
    return revenue_check(ticket_fact_monthly(spark, data_dir))


def monthly_activity(fact: DataFrame) -> DataFrame:
    """Revenue and cell-months per (geounit, fiscal month) of the fact."""
    return fact.groupBy("geounit", "fiscal_month").agg(
        F.sum(F.col("tickets_revenue").cast(MONEY)).cast("double").alias("tickets_revenue"),
        F.sum("operating_cellmonth").alias("operating_cellmonth"),
    )


def geounit_month_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and operating cell-months per geounit and fiscal month."""
    return monthly_activity(ticket_fact_monthly(spark, data_dir))


def run_ticket_fact_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    check_geounit: str = "APG",
    check_year: int = 2022,
    check_month: int = 11,
) -> dict:
    """Build and write the monthly fact with the audits the job prints.

    Activity days are built and written first; the fact then reads that
    written table, which also cuts the lineage a lost executor would have
    to recompute.  Both writes replace earlier output, so a rerun after a
    stop yields the same tables.
    """
    days_path = write_table(activity_days(spark, data_dir), os.path.join(out_dir, "activity_days"))
    days = spark.read.parquet(days_path)
    cleaned = cleaned_tickets(spark, data_dir)
    leftover = remaining_nulls(cleaned, ["start_ts", "end_ts"]).first().asDict()
    fact_path = write_table(ticket_fact(cleaned, days), os.path.join(out_dir, "ticket_fact"))
    fact = spark.read.parquet(fact_path).select(*FACT_COLUMNS)
    audit = revenue_audit(cleaned, fact).first().asDict()
    zero = zero_revenue_groups(fact)
    check = revenue_check(fact, check_geounit, check_year, check_month).first().asDict()
    return {
        "activity_days_path": days_path,
        "fact_path": fact_path,
        "nulls_after_cleaning": {k: v for k, v in leftover.items() if v},
        "audit": audit,
        "zero_revenue_groups": zero.count(),
        "zero_revenue_sample": [r.asDict() for r in zero.orderBy(*FACT_COLUMNS[:11]).limit(5).collect()],
        "revenue_check": check,
    }
