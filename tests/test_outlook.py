"""Forecasts that know the past alone, and the ledger revenue model."""

import datetime as dt
import math

import pandas as pd
from pyspark.sql import functions as F

from fieldrev.plans import features, ledger_model, outlook

REVENUE = "geounit string, fiscal_month date, revenue double"


def forecast(spark, rows, **options):
    got = outlook.forecast_revenue(spark.createDataFrame(rows, REVENUE), **options).collect()
    return {(r.geounit, r.fiscal_month): r.predicted for r in got}


def months(first, values, geounit):
    return [(geounit, dt.date(first + i // 12, i % 12 + 1, 1), float(v)) for i, v in enumerate(values)]


def test_later_rows_change_nothing(spark, sf001):
    known = outlook.ticket_revenue_report(spark, sf001)
    last = dt.date(2024, 6, 1)
    changed = known.withColumn("revenue", F.when(F.col("fiscal_month") > last, 1e9).otherwise(F.col("revenue")))
    late = spark.createDataFrame([("NEW", dt.date(2024, 7, 1), 5.0)], REVENUE)
    first = {tuple(r) for r in outlook.forecast_revenue(known).collect()}
    assert first == {tuple(r) for r in outlook.forecast_revenue(changed.unionByName(late).repartition(3)).collect()}
    assert all(math.isfinite(p) for _, _, p in first)


def test_error_is_close_to_that_of_the_yearly_mean(spark, sf001):
    got = outlook.future_revenue_forecast(spark, sf001).toPandas()
    report = outlook.ticket_revenue_report(spark, sf001).toPandas()
    wanted = set(report[report.fiscal_month <= dt.date(2024, 6, 1)].geounit)
    assert set(got.geounit) == wanted and len(got) == 3 * len(wanted)
    year = report[(report.fiscal_month > dt.date(2023, 6, 1)) & (report.fiscal_month <= dt.date(2024, 6, 1))]
    mean = got.geounit.map(year.groupby("geounit").revenue.sum() / 12).fillna(0)
    known = got.actual.notna()
    assert known.any() and (got.actual - got.predicted)[known].abs().sum() <= 2 * (got.actual - mean)[known].abs().sum()


def test_a_yearly_season_is_learnt(spark):
    season = [100 + 80 * (i % 12 == 6) + 40 * (i % 12 == 7) for i in range(36)]
    rows = [row for k, name in enumerate("abcdef", 1) for row in months(2021, [v * 10**k for v in season], name)]
    got = forecast(spark, rows, last_month=dt.date(2023, 6, 1), horizon=2)
    assert all(got[name, dt.date(2023, 7, 1)] > 1.3 * 100 * 10**k for k, name in enumerate("abcdef", 1))


def test_sparse_series_fall_back_to_their_mean(spark):
    rows = [("one", dt.date(2024, 3, 1), 120.0), ("old", dt.date(2001, 1, 1), 7.0), ("later", dt.date(2024, 8, 1), 1.0)]
    got = forecast(spark, rows, horizon=1)
    assert got == {("one", dt.date(2024, 7, 1)): 10.0, ("old", dt.date(2024, 7, 1)): 0.0}
    assert forecast(spark, []) == {}


def test_ledger_model_is_repeatable_and_no_worse_than_the_mean(spark, sf001):
    rows = ledger_model.numbered_features(features.ledger_features(spark, sf001)).cache()
    assert rows.columns == ["posting_id", "feature_1", "feature_2", "feature_3", "feature_4", "revenue"]
    first = ledger_model.predict_ledger_revenue(rows).toPandas().set_index("posting_id").sort_index()
    again = ledger_model.predict_ledger_revenue(rows.orderBy("revenue").repartition(5)).toPandas().set_index("posting_id").sort_index()
    pd.testing.assert_frame_equal(first, again)
    split = features.ledger_random_split(spark, sf001).toPandas().set_index("posting_id").split
    assert (first.split == split.loc[first.index]).all() and len(first) == rows.count()
    train, test = first[first.split == "train"], first[first.split == "test"]
    rmse = lambda error: math.sqrt((error**2).mean())
    assert len(test) >= 500 and rmse(test.actual - test.predicted) <= 1.05 * rmse(test.actual - train.actual.mean())


def test_ledger_model_without_rows(spark):
    shape = "posting_id long, feature_1 int, revenue double"
    assert ledger_model.predict_ledger_revenue(spark.createDataFrame([], shape)).count() == 0
    assert ledger_model.predict_ledger_revenue(spark.createDataFrame([(1, 2, 5.0)], shape)).first()["predicted"] in (0.0, 5.0)
