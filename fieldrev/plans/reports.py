"""Ticket, ledger and capacity reports over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldrev.functions import fiscal_month, month_end, parse_year_month
from fieldrev.functions.stats import MONEY
from fieldrev.operators.aggregates import distinct_values, money_stats, monthly_totals, ranked, value_counts
from fieldrev.operators.profiling import null_counts
from fieldrev.sources import read_table

# The ledger lines that count as wireline service revenue.
SERVICE_BUSINESS_LINE = "WLES"
SERVICE_ACCOUNT_CATEGORY = "Service Revenue"


# --- tickets -----------------------------------------------------------------

def monthly_ticket_revenue(tickets: DataFrame) -> DataFrame:
    """Raw ticket revenue per (geounit, fiscal month); null keys left out."""
    rows = tickets.select("geounit", fiscal_month("end_ts").alias("fiscal_month"), "net_value")
    return monthly_totals(rows, ["geounit", "fiscal_month"], {"revenue": "net_value"}, {"revenue"})


def ticket_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket revenue per geounit and fiscal month from the raw, uncleaned tickets."""
    return monthly_ticket_revenue(read_table(spark, data_dir, "field_tickets"))


def repeated_ticket_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ticket revenue beside what exact copies of ticket rows add to it."""
    tickets = read_table(spark, data_dir, "field_tickets")
    rows = tickets.groupBy(*tickets.columns).agg(F.count(F.lit(1)).alias("copies"))
    # The two types multiply without loss.
    value, surplus = F.col("net_value").cast("decimal(25,8)"), F.col("copies") - 1
    total = lambda times: F.coalesce(F.sum(value * times.cast("decimal(12,0)")), F.lit(0)).cast("double")
    months = rows.withColumn("fiscal_month", fiscal_month("end_ts")).where("geounit is not null and fiscal_month is not null")
    return months.groupBy("geounit", "fiscal_month").agg(
        total(F.col("copies")).alias("revenue"),
        F.sum("copies").alias("ticket_rows"),
        F.sum(surplus).alias("surplus_rows"),
        total(surplus).alias("surplus_revenue"),
    )


def geounit_revenue_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each geounit's monthly ticket revenue with its centred yearly trend and the calendar month's usual share of it."""
    monthly = ticket_revenue_report(spark, data_dir)
    ends = monthly.groupBy("geounit").agg(F.min("fiscal_month").alias("first"), F.max("fiscal_month").alias("last"))
    months = ends.select("geounit", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("fiscal_month"))
    full = months.join(monthly, ["geounit", "fiscal_month"], "left").na.fill(0.0, ["revenue"])
    # Each series has one row for each month from here on.
    order = Window.partitionBy("geounit").orderBy("fiscal_month")
    ends_half = (F.lag("revenue", 6).over(order) + F.lead("revenue", 6).over(order)) / 2
    trend = (F.sum("revenue").over(order.rowsBetween(-5, 5)) + ends_half) / 12
    ratio = F.when(F.col("trend") > 0, F.col("revenue") / F.col("trend"))
    season = Window.partitionBy("geounit", F.month("fiscal_month"))
    return full.withColumn("trend", trend).withColumn("seasonal_index", F.avg(ratio).over(season)).select(
        "geounit", "fiscal_month", "revenue", "trend", "seasonal_index"
    )


def ticket_job_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per job type and their share of all rows, in percent."""
    return value_counts(read_table(spark, data_dir, "field_tickets"), "job_type", "ticket_count")


def ticket_job_type_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct job types, a missing one counted as a value."""
    return distinct_values(read_table(spark, data_dir, "field_tickets"), "job_type")


def ticket_monthly_revenue_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, min and max of each geounit's monthly ticket revenue."""
    monthly = ticket_revenue_report(spark, data_dir)
    stats = money_stats(monthly, "geounit", "revenue")
    return stats.select(
        "geounit",
        F.col("mean").alias("mean_revenue"),
        F.col("median").alias("median_revenue"),
        F.col("min").alias("min_revenue"),
        F.col("max").alias("max_revenue"),
    )


def ticket_revenue_series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the monthly ticket revenue series."""
    from fieldrev.operators.profiling import describe

    return describe(ticket_revenue_report(spark, data_dir), ["revenue"])


def cleaned_ticket_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column after cleaning; only the two times may be non-zero."""
    from fieldrev.operators.cleaning import clean_tickets

    return null_counts(clean_tickets(read_table(spark, data_dir, "field_tickets")))


def ticket_revenue_report_side_outputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The tables the ticket revenue report prints beside the monthly series."""
    from fieldrev.operators.profiling import describe

    monthly = ticket_revenue_report(spark, data_dir)
    return {
        "job_type_mix": ticket_job_type_mix(spark, data_dir),
        "job_type_values": ticket_job_type_values(spark, data_dir),
        "monthly_stats": ticket_monthly_revenue_stats(spark, data_dir),
        "summary": describe(monthly, ["revenue"]),
        "nulls": null_counts(monthly),
    }


# --- ledger ------------------------------------------------------------------

def service_lines(
    ledger: DataFrame,
    business_line: str = SERVICE_BUSINESS_LINE,
    account_category: str = SERVICE_ACCOUNT_CATEGORY,
) -> DataFrame:
    """Ledger lines of one business line and account category, matched exactly."""
    return ledger.where(
        (F.col("sub_business_line") == F.lit(business_line))
        & (F.col("account_category") == F.lit(account_category))
    )


def ledger_service_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wireline service-revenue lines of the ledger."""
    return service_lines(read_table(spark, data_dir, "ledger_lines"))


def ledger_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly service revenue per geounit, labelled by month end."""
    lines = ledger_service_revenue(spark, data_dir).select(
        "geounit", month_end("month_date").alias("month_end"), "revenue"
    )
    return monthly_totals(lines, ["geounit", "month_end"], {"revenue": "revenue"}, {"revenue"})


def ledger_revenue_series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the monthly ledger service-revenue series."""
    from fieldrev.operators.profiling import describe

    return describe(ledger_revenue_report(spark, data_dir), ["revenue"])


def ledger_revenue_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values in each column of the monthly ledger service-revenue series."""
    return null_counts(ledger_revenue_report(spark, data_dir))


def ledger_revenue_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-by-geounit table of service revenue; absent cells stay null."""
    monthly = ledger_revenue_report(spark, data_dir)
    geounits = [r[0] for r in monthly.select("geounit").distinct().orderBy("geounit").collect()]
    return monthly.groupBy("month_end").pivot("geounit", geounits).agg(F.sum("revenue"))


def ledger_geounit_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total service revenue per geounit, ranked from the largest."""
    totals = ledger_revenue_report(spark, data_dir).groupBy("geounit").agg(
        F.sum(F.col("revenue").cast(MONEY)).cast("double").alias("total_revenue")
    )
    return ranked(totals, [F.desc("total_revenue"), F.asc("geounit")]).select(
        "geounit", "total_revenue", "rank"
    )


# --- capacity ----------------------------------------------------------------

def monthly_capacity(capacity: DataFrame) -> DataFrame:
    """Cell-months per geounit and calendar month; repeated rows count each time."""
    rows = capacity.select("geounit", parse_year_month("year_month").alias("month"), "cell_months")
    return rows.groupBy("geounit", "month").agg(
        F.coalesce(F.sum("cell_months"), F.lit(0.0)).alias("cell_months")
    )


def capacity_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crew-unit capacity in cell-months per geounit and month."""
    return monthly_capacity(read_table(spark, data_dir, "cell_capacity"))
