"""The monthly three-source panel: fact activity, ledger revenue and capacity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrev.functions import pair_count, pearson, pearson_p_value, quarter_label
from fieldrev.functions.stats import MONEY
from fieldrev.operators.aggregates import monthly_totals
from fieldrev.operators.reconcile import align_sources
from fieldrev.plans.reports import monthly_capacity, service_lines
from fieldrev.plans.tickets import ticket_fact_monthly
from fieldrev.sources import read_table

# Geounits and months the study covers.
PANEL_GEOUNITS = ["QTG", "ECP", "APG", "NAO"]
PANEL_START = dt.date(2023, 4, 1)
PANEL_END = dt.date(2024, 6, 30)

PANEL_MEASURES = ["tickets_revenue", "operating_cellmonth", "ledger_revenue", "cell_months"]


def _in_panel(month_col: str, geounits, start, end):
    return F.col("geounit").isin(geounits) & F.col(month_col).between(F.lit(start), F.lit(end))


def activity_revenue_panel(
    spark: SparkSession,
    data_dir: str,
    geounits: list[str] = PANEL_GEOUNITS,
    start: dt.date = PANEL_START,
    end: dt.date = PANEL_END,
) -> DataFrame:
    """Monthly fact revenue and cell-months, ledger revenue and capacity.

    Each source is filtered to the geounits and months and reduced to one
    row per (geounit, month) before the outer joins, so the joins see only
    monthly rows and cannot fan out.
    """
    fact = ticket_fact_monthly(spark, data_dir).where(_in_panel("fiscal_month", geounits, start, end))
    fact_m = fact.groupBy("geounit", F.col("fiscal_month").alias("month")).agg(
        F.sum(F.col("tickets_revenue").cast(MONEY)).cast("double").alias("tickets_revenue"),
        F.sum("operating_cellmonth").alias("operating_cellmonth"),
    )
    lines = service_lines(read_table(spark, data_dir, "ledger_lines")).where(
        _in_panel("month_date", geounits, start, end)
    ).select("geounit", F.col("month_date").alias("month"), "revenue")
    ledger_m = monthly_totals(lines, ["geounit", "month"], {"ledger_revenue": "revenue"}, {"ledger_revenue"})
    capacity_m = monthly_capacity(read_table(spark, data_dir, "cell_capacity")).where(
        _in_panel("month", geounits, start, end)
    )
    panel = align_sources(
        [
            (fact_m, ["tickets_revenue", "operating_cellmonth"]),
            (ledger_m, ["ledger_revenue"]),
            (capacity_m, ["cell_months"]),
        ],
        ["geounit", "month"],
    )
    return panel.withColumn("quarter", quarter_label("month"))


def quarterly_totals(panel: DataFrame) -> DataFrame:
    return panel.groupBy("geounit", "quarter").agg(*[F.sum(m).alias(m) for m in PANEL_MEASURES])


def panel_quarterly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly sums of the four panel measures per geounit."""
    return quarterly_totals(activity_revenue_panel(spark, data_dir))


def geounit_correlations(panel: DataFrame) -> DataFrame:
    return panel.groupBy("geounit").agg(
        pearson("tickets_revenue", "operating_cellmonth").alias("tickets_vs_operating"),
        pearson("ledger_revenue", "operating_cellmonth").alias("ledger_vs_operating"),
        pearson("tickets_revenue", "cell_months").alias("tickets_vs_capacity"),
        pearson("ledger_revenue", "cell_months").alias("ledger_vs_capacity"),
    )


def panel_geounit_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per geounit, revenue against fact cell-months and against capacity."""
    return geounit_correlations(activity_revenue_panel(spark, data_dir))


def pearson_tests(panel: DataFrame) -> DataFrame:
    """r and two-sided p-value for every (cell-month measure, revenue measure) pair.

    One row per scope (each geounit, and all rows with a null geounit) and
    pair, from a single rollup aggregate.
    """
    pairs = [(x, y) for x in ["operating_cellmonth", "cell_months"] for y in ["tickets_revenue", "ledger_revenue"]]
    aggs = []
    for i, (x, y) in enumerate(pairs):
        aggs += [pair_count(x, y).alias(f"n{i}"), pearson(x, y).alias(f"r{i}")]
    wide = panel.rollup("geounit").agg(*aggs)
    long = wide.select(
        "geounit",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(f"n{i}").alias("n"), F.col(f"r{i}").alias("r"))
                    for i, (x, y) in enumerate(pairs)
                ]
            )
        ).alias("t"),
    ).select("geounit", "t.x", "t.y", F.col("t.n").cast("bigint").alias("n"), "t.r")
    r = F.when(F.col("n") > 2, F.col("r"))
    return long.select("geounit", "x", "y", "n", r.alias("r"), pearson_p_value(r, F.col("n")).alias("p_value"))


def panel_pearson_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson tests between cell-month and revenue measures, per geounit and overall."""
    return pearson_tests(activity_revenue_panel(spark, data_dir))
