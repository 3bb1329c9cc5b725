"""Revenue outlook: the coming months of each geounit, forecast from its past months alone.

Every series is scaled by its mean over the last twelve months, so that one
linear model can learn from all geounits, large and small.  It sees the last
three months and the same month a year ago.  Months are forecast one after
the other; each forecast counts as known for the next.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrev.plans.reports import ticket_revenue_report

LAST_KNOWN_MONTH = dt.date(2024, 6, 1)
HORIZON = 3
#: Months of history that are looked at, and those that a forecast sees.
HISTORY, LAGS, YEAR = 36, (1, 2, 3, 12), 12


def past_months(revenue: DataFrame, last_month: dt.date, months: int = HISTORY) -> DataFrame:
    """(geounit, past): the last ``months`` monthly revenues up to ``last_month``, oldest first.

    A month without a row counts as 0.  Geounits whose rows are all later are
    left out, those with older rows only have zeros.
    """
    back = F.months_between(F.lit(last_month), F.col("fiscal_month")).cast("int")
    known = revenue.where(F.col("fiscal_month") <= F.lit(last_month)).select("geounit", back.alias("back"), "revenue")
    recent = F.when(F.col("back") < months, F.struct("back", "revenue"))
    by_month = known.groupBy("geounit").agg(F.map_from_entries(F.collect_list(recent)).alias("by_month"))
    value = lambda i: F.coalesce(F.try_element_at("by_month", i), F.lit(0.0))
    return by_month.select("geounit", F.transform(F.sequence(F.lit(months - 1), F.lit(0), F.lit(-1)), value).alias("past"))


def _with_features(series: DataFrame, before: Column) -> DataFrame:
    """Adds the year's mean ``level`` before a month and the lags relative to it; ``before`` are the months up to there."""
    year = F.slice(before, -YEAR, YEAR)
    level = F.aggregate(year, F.lit(0.0), lambda total, x: total + x) / YEAR
    rows = series.withColumn("before", before).withColumn("level", level)
    lags = [F.coalesce(F.try_divide(F.element_at("before", -lag), F.col("level")), F.lit(0.0)).alias(f"lag_{lag}") for lag in LAGS]
    assembler = VectorAssembler(inputCols=[f"lag_{lag}" for lag in LAGS], outputCol="features")
    return assembler.transform(rows.select("*", *lags)).drop("before", *assembler.getInputCols())


def fit_outlook(series: DataFrame, regularization: float = 0.1):
    """Learn from every month with revenue in each of the twelve months before; large geounits weigh more.

    Years that begin before a geounit's first revenue would teach growth that
    won't go on.  Returns None if there is no such month.
    """
    months = series.withColumn("at", F.explode(F.sequence(F.lit(YEAR), F.size("past") - 1)))
    full = months.where(F.forall(F.slice("past", F.col("at") - YEAR + 1, F.lit(YEAR)), lambda x: x > 0))
    rows = _with_features(full, F.slice("past", F.lit(1), F.col("at")))
    rows = rows.withColumn("change", F.get("past", F.col("at")) / F.col("level")).select("features", "change", "level")
    if rows.isEmpty():
        return None
    return LinearRegression(labelCol="change", weightCol="level", regParam=regularization, solver="normal").fit(rows)


def forecast_revenue(revenue: DataFrame, last_month: dt.date = LAST_KNOWN_MONTH, horizon: int = HORIZON) -> DataFrame:
    """(geounit, fiscal_month, predicted) for the ``horizon`` months after ``last_month``.

    ``revenue`` has one row per geounit and fiscal month; rows after
    ``last_month`` change nothing.  A geounit without positive revenue over
    the last year is forecast at that year's mean.
    """
    series = past_months(revenue, last_month)
    model = fit_outlook(series)
    for _ in range(horizon):
        rows = _with_features(series, F.col("past"))
        rows = model.transform(rows) if model else rows.withColumn("prediction", F.lit(1.0))
        change = F.when(F.col("level") > 0, F.col("prediction")).otherwise(1.0)
        series = rows.select("geounit", F.concat("past", F.array(F.bround(F.col("level") * change, 2))).alias("past"))
    months = F.posexplode(F.slice("past", -horizon, horizon)).alias("step", "predicted")
    return series.select("geounit", months).select(
        "geounit", F.add_months(F.lit(last_month), F.col("step") + 1).alias("fiscal_month"), "predicted"
    )


def future_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each geounit's ticket revenue for the coming quarter, beside what came in since."""
    revenue = ticket_revenue_report(spark, data_dir)
    actual = revenue.select("geounit", "fiscal_month", F.col("revenue").alias("actual"))
    return forecast_revenue(revenue).join(actual, ["geounit", "fiscal_month"], "left").select(
        "geounit", "fiscal_month", "actual", "predicted"
    )
