"""Journal jobs: operating days per activity and the operating-time report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldrev.functions import days_in_month, duration_days, fiscal_month
from fieldrev.functions.dates import FISCAL_CUTOFF_DAY
from fieldrev.operators.intervals import (
    covered_days, covered_spans, null_time_rows, operating_days, operating_days_by_month, usable_journal_rows,
)
from fieldrev.plans.reports import capacity_monthly
from fieldrev.sources import read_table, write_table


def journal(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "journal_intervals")


def journal_operating_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operating days, geounit, first start and last-starting end per activity."""
    return operating_days(journal(spark, data_dir))


def journal_null_time_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journal rows set aside because their start or end time is missing."""
    return null_time_rows(journal(spark, data_dir))


def with_duration(activity_days: DataFrame) -> DataFrame:
    """Adds ``oa_duration_days``: oa_end - oa_start in fractional, signed days."""
    return activity_days.withColumn("oa_duration_days", duration_days("oa_start", "oa_end"))


def operating_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per activity, operating days beside the elapsed first-start-to-last-end time."""
    return with_duration(journal_operating_days(spark, data_dir))


def double_counted_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operating days beside the distinct dates they cover: what overlapping and re-entered intervals add."""
    counted = journal_operating_days(spark, data_dir).select("activity_id", "geounit", "operating_days")
    both = counted.join(covered_days(journal(spark, data_dir)), "activity_id", "left").na.fill(0, ["calendar_days"])
    return both.withColumn("difference", F.col("operating_days") - F.col("calendar_days"))


def activity_days_by_fiscal_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each activity's operating days in the fiscal months they fall in, not all in the month of its start."""
    return operating_days_by_month(journal(spark, data_dir))


def journal_completeness_at_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each fiscal month's activity the journal held when the month closed, and when it was complete."""
    rows = journal(spark, data_dir)
    spans = usable_journal_rows(rows).groupBy(
        "activity_id", F.to_date("start_ts").alias("first_day"), F.to_date("end_ts").alias("last_day")
    ).agg(F.min("logged_at").alias("logged_at"))
    dates = F.explode(F.sequence("first_day", "last_day", F.expr("interval 1 day"))).alias("day")
    known = spans.where("first_day <= last_day").select("activity_id", dates, "logged_at").groupBy("activity_id", "day").agg(
        F.min("logged_at").alias("known_at")
    )
    geounits = operating_days(rows).select("activity_id", "geounit")
    month = fiscal_month("day")
    in_time = F.to_date("known_at") <= F.date_add(month, FISCAL_CUTOFF_DAY - 1)
    months = known.join(geounits, "activity_id").groupBy("geounit", month.alias("fiscal_month")).agg(
        F.count(F.lit(1)).alias("activity_days"),
        F.count_if(in_time).alias("known_at_close"),
        F.to_date(F.max("known_at")).alias("complete_on"),
    )
    late = (F.col("activity_days") - F.col("known_at_close")) * 100.0 / F.col("activity_days")
    return months.select("geounit", "fiscal_month", "activity_days", "known_at_close", late.alias("late_pct"), "complete_on")


def daily_activities(journal_rows: DataFrame) -> DataFrame:
    """(geounit, day, activities): how many activities run on each date, for dates with any.

    An activity counts under its own geounit.  Spans only add a step up and a
    step down, so the running number is built from one row per geounit and
    date on which it changes.
    """
    geounits = operating_days(journal_rows).select("activity_id", "geounit")
    steps = F.array(
        F.struct(F.col("first_day").alias("day"), F.lit(1).alias("change")),
        F.struct(F.date_add("last_day", 1).alias("day"), F.lit(-1).alias("change")),
    )
    changes = covered_spans(journal_rows).join(geounits, "activity_id").select("geounit", F.inline(steps)).groupBy("geounit", "day").agg(
        F.sum("change").alias("change")
    )
    order = Window.partitionBy("geounit").orderBy("day")
    running = changes.select(
        "geounit", "day", F.sum("change").over(order).alias("activities"), F.date_sub(F.lead("day").over(order), 1).alias("until")
    )
    dates = F.explode(F.sequence("day", "until", F.expr("interval 1 day"))).alias("day")
    return running.where("activities > 0").select("geounit", dates, "activities")


def peak_crew_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most activities at once in each geounit and month, beside the crew capacity of that month."""
    months = daily_activities(journal(spark, data_dir)).groupBy("geounit", F.trunc("day", "MM").alias("month")).agg(
        F.max(F.struct("activities", F.datediff(F.lit("1970-01-01"), "day").alias("earliest"), "day")).alias("peak"),
        F.sum("activities").alias("total"),
    )
    demand = months.select("geounit", "month", "peak.activities", F.col("peak.day").alias("day"), "total", F.lit(0.0).alias("cell_months"))
    capacity = capacity_monthly(spark, data_dir).select(
        "geounit", "month", F.lit(0).cast("long").alias("activities"), F.lit(None).cast("date").alias("day"),
        F.lit(0).cast("long").alias("total"), "cell_months",
    )
    # Grouping pairs the two sides' rows, also those without a geounit.
    return demand.unionByName(capacity).groupBy("geounit", "month").agg(
        F.max("activities").alias("peak_activities"),
        F.max("day").alias("peak_date"),
        (F.sum("total") / days_in_month("month")).alias("mean_activities"),
        F.sum("cell_months").alias("cell_months"),
    )


def run_journal_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the activity-days table under ``out_dir`` and report what was set aside.

    The write replaces any earlier output, so a rerun after a stop yields
    the same table.
    """
    raw = journal(spark, data_dir)
    path = write_table(operating_days(raw), os.path.join(out_dir, "activity_days"))
    set_aside = null_time_rows(raw).count()
    ignored = raw.where(F.col("activity_id").isNull()).count()
    return {"path": path, "null_time_rows": set_aside, "null_activity_rows": ignored}


# --- operating-time statistics -----------------------------------------------

def monthly_days(report: DataFrame) -> DataFrame:
    """Operating days summed by the calendar month of each activity's first start."""
    return report.groupBy(F.trunc(F.to_date("oa_start"), "MM").alias("month")).agg(
        F.sum("operating_days").cast("bigint").alias("operating_days")
    ).where(F.col("month").isNotNull())


def monthly_operating_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total operating days per calendar month of the activities' first start."""
    return monthly_days(journal_operating_days(spark, data_dir))


def days_by_geounit(days: DataFrame, k: int = 10) -> DataFrame:
    """Mean, exact median, min and max days per geounit; the k highest means.

    The median uses the distributed exact quantile, so a geounit with a
    third of all activities is never gathered in one task.
    """
    from fieldrev.operators.aggregates import ranked
    from fieldrev.operators.profiling import exact_quantiles

    present = days.where(F.col("geounit").isNotNull())
    basic = present.groupBy("geounit").agg(
        F.avg("operating_days").alias("mean_days"),
        F.min("operating_days").alias("min_days"),
        F.max("operating_days").alias("max_days"),
    )
    median = exact_quantiles(present, ["geounit"], "operating_days", [0.5]).select(
        "geounit", F.col("q0").alias("median_days")
    )
    stats = basic.join(median, "geounit", "left")
    return ranked(stats, [F.desc("mean_days"), F.asc("geounit")], limit=k).select(
        "rank", "geounit", "mean_days", "median_days", "min_days", "max_days"
    )


def operating_days_by_geounit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-geounit statistics of activity operating days, top ten by mean."""
    return days_by_geounit(journal_operating_days(spark, data_dir))


def extremes(days: DataFrame, k: int = 10) -> DataFrame:
    """The k activities with the most and the k with the fewest days."""
    from fieldrev.operators.aggregates import ranked

    cols = ["activity_id", "geounit", "operating_days"]
    top = ranked(days.select(*cols), [F.desc("operating_days"), F.asc("activity_id")], limit=k)
    bottom = ranked(days.select(*cols), [F.asc("operating_days"), F.asc("activity_id")], limit=k)
    return top.select(F.lit("top").alias("which"), "rank", *cols).unionByName(
        bottom.select(F.lit("bottom").alias("which"), "rank", *cols)
    )


def operating_days_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten activities with the most and the ten with the fewest operating days."""
    return extremes(journal_operating_days(spark, data_dir))


def days_exceeding_duration_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of activities whose counted days exceed their elapsed duration."""
    report = operating_time_report(spark, data_dir)
    out = report.agg(
        F.count(F.lit(1)).alias("activities"),
        F.count_if(F.col("operating_days") > F.col("oa_duration_days")).alias("exceeding"),
    )
    return out.select(
        "activities", "exceeding",
        F.try_divide(F.col("exceeding") * F.lit(100.0), F.col("activities")).alias("percentage"),
    )


def days_duration_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of operating days with elapsed duration."""
    from fieldrev.functions import pearson

    report = operating_time_report(spark, data_dir)
    return report.agg(
        F.count(F.lit(1)).alias("n"), pearson("operating_days", "oa_duration_days").alias("r")
    )


def operating_days_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of operating days per activity with the automatic bin width."""
    from fieldrev.operators.profiling import auto_histogram

    return auto_histogram(journal_operating_days(spark, data_dir), "operating_days")


def activity_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of each activity's elapsed duration in days."""
    from fieldrev.operators.profiling import auto_histogram

    return auto_histogram(operating_time_report(spark, data_dir), "oa_duration_days")


def operating_days_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of operating days on 200 points."""
    from fieldrev.operators.profiling import gaussian_kde

    return gaussian_kde(journal_operating_days(spark, data_dir), "operating_days")


def activity_duration_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of elapsed duration on 200 points."""
    from fieldrev.operators.profiling import gaussian_kde

    return gaussian_kde(operating_time_report(spark, data_dir), "oa_duration_days")


def activity_days_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of operating days and elapsed duration."""
    from fieldrev.operators.profiling import describe

    return describe(operating_time_report(spark, data_dir), ["operating_days", "oa_duration_days"])
