"""Reconciling ticket revenue with ledger service revenue."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrev.functions import pct_difference, pearson
from fieldrev.functions.stats import MONEY
from fieldrev.operators.aggregates import monthly_totals
from fieldrev.operators.allocation import with_fiscal_month
from fieldrev.operators.profiling import grouped_summary
from fieldrev.operators.reconcile import align_sources, key_overlap, match_tickets, unmatched
from fieldrev.plans.reports import monthly_ticket_revenue, service_lines
from fieldrev.sources import read_table, write_key_list

# First month of the reconciliation window.
RECONCILE_SINCE = dt.date(2022, 10, 1)


def aligned_revenue(tickets: DataFrame, ledger: DataFrame, since: dt.date = RECONCILE_SINCE) -> DataFrame:
    """Monthly ticket and ledger service revenue per geounit from ``since``.

    Both sides are reduced to one row per (geounit, month) and filtered to
    the window before the outer join, so the join sees only monthly rows.
    """
    t = monthly_ticket_revenue(tickets).where(F.col("fiscal_month") >= F.lit(since)).select(
        "geounit", F.col("fiscal_month").alias("month"), F.col("revenue").alias("tickets_revenue")
    )
    lines = service_lines(ledger).where(F.col("month_date") >= F.lit(since)).select(
        "geounit", F.col("month_date").alias("month"), "revenue"
    )
    ledger_monthly = monthly_totals(lines, ["geounit", "month"], {"ledger_revenue": "revenue"}, {"ledger_revenue"})
    return align_sources(
        [(t, ["tickets_revenue"]), (ledger_monthly, ["ledger_revenue"])], ["geounit", "month"]
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned monthly ticket and ledger revenue per geounit since October 2022."""
    return aligned_revenue(
        read_table(spark, data_dir, "field_tickets"), read_table(spark, data_dir, "ledger_lines")
    )


def revenue_gaps(aligned: DataFrame) -> DataFrame:
    totals = aligned.groupBy("geounit").agg(
        F.sum(F.col("tickets_revenue").cast(MONEY)).cast("double").alias("tickets_total"),
        F.sum(F.col("ledger_revenue").cast(MONEY)).cast("double").alias("ledger_total"),
    )
    diff = F.col("ledger_total") - F.col("tickets_total")
    return totals.select(
        "geounit", "tickets_total", "ledger_total", diff.alias("difference"),
        pct_difference("ledger_total", "tickets_total").alias("difference_pct"),
    )


def revenue_gap_by_geounit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per geounit, ticket and ledger totals since October 2022 and their gap."""
    return revenue_gaps(revenue_reconciliation(spark, data_dir))


def source_correlation(aligned: DataFrame) -> DataFrame:
    """Pearson r per geounit and over all rows (the row with a null geounit)."""
    return aligned.rollup("geounit").agg(
        F.count(F.lit(1)).alias("n"), pearson("tickets_revenue", "ledger_revenue").alias("r")
    )


def revenue_source_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of monthly ticket and ledger revenue, per geounit and overall."""
    return source_correlation(revenue_reconciliation(spark, data_dir))


def _ticket_ids(spark, data_dir):
    return read_table(spark, data_dir, "field_tickets").select("ticket_id")


def _ledger_numbers(spark, data_dir):
    return service_lines(read_table(spark, data_dir, "ledger_lines")).select("ticket_number")


def unmatched_ticket_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket bases that no ledger service line names, with their greatest id."""
    return unmatched(_ticket_ids(spark, data_dir), "ticket_id", _ledger_numbers(spark, data_dir), "ticket_number")


def unmatched_ledger_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger service-line bases that no ticket has, with their greatest number."""
    return unmatched(_ledger_numbers(spark, data_dir), "ticket_number", _ticket_ids(spark, data_dir), "ticket_id")


def unmatched_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of bases only in tickets, only in the ledger, and in both."""
    return key_overlap(_ticket_ids(spark, data_dir), "ticket_id", _ledger_numbers(spark, data_dir), "ticket_number")


def ticket_ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket and ledger revenue ticket by ticket, and how many months late it was posted."""
    tickets = with_fiscal_month(read_table(spark, data_dir, "field_tickets").select("ticket_id", "end_ts", "net_value"))
    return match_tickets(tickets, service_lines(read_table(spark, data_dir, "ledger_lines")))


def series_summary(aligned: DataFrame) -> DataFrame:
    long = aligned.select(
        "geounit",
        F.explode(
            F.array(
                F.struct(F.lit("tickets").alias("source"), F.col("tickets_revenue").alias("x")),
                F.struct(F.lit("ledger").alias("source"), F.col("ledger_revenue").alias("x")),
            )
        ).alias("s"),
    ).select("geounit", "s.source", F.col("s.x").alias("x"))
    return grouped_summary(long, ["geounit", "source"], "x")


def reconciliation_series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of each geounit's aligned monthly series."""
    return series_summary(revenue_reconciliation(spark, data_dir))


def run_reconciliation_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the unmatched key lists and return the reconciliation tables."""
    tickets_only = unmatched_ticket_ids(spark, data_dir)
    ledger_only = unmatched_ledger_numbers(spark, data_dir)
    return {
        "aligned": revenue_reconciliation(spark, data_dir),
        "gaps": revenue_gap_by_geounit(spark, data_dir),
        "correlation": revenue_source_correlation(spark, data_dir),
        "unmatched_ticket_ids": write_key_list(tickets_only, "ticket_id", os.path.join(out_dir, "unmatched_ticket_ids")),
        "unmatched_ledger_numbers": write_key_list(ledger_only, "ticket_number", os.path.join(out_dir, "unmatched_ledger_numbers")),
    }
