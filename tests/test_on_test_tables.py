"""Checks on the shipped test tables for queries without exact reference SQL."""

import math

import pandas as pd
from pyspark.sql import functions as F

from fieldrev.catalog import QUERIES
from fieldrev.functions import fiscal_month
from fieldrev.plans import features, profile


def test_value_quantiles_within_one_percent_of_rank(spark, sf001):
    got = profile.ticket_value_quantiles_approx(spark, sf001).toPandas().set_index("geounit")
    raw = spark.read.parquet(f"{sf001}/field_tickets.parquet").select("geounit", "net_value").dropna().toPandas()
    for geo, grp in raw.groupby("geounit"):
        v = sorted(grp.net_value)
        n = len(v)
        assert got.loc[geo, "n"] == n
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert v[lo - 1] <= got.loc[geo, col] <= v[hi - 1]


def test_distinct_wells_within_five_percent(spark, sf001):
    got = profile.distinct_wells_approx(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/field_tickets.parquet").select("ticket_id", "well_name", "end_ts", "geounit")
    exact = raw.select("geounit", fiscal_month("end_ts").alias("fiscal_month"), "well_name").dropna(
        subset=["geounit", "fiscal_month"]
    ).groupBy("geounit", "fiscal_month").agg(F.count(F.lit(1)).alias("t"), F.count_distinct("well_name").alias("w"))
    both = got.join(exact, ["geounit", "fiscal_month"], "full").toPandas()
    assert both.tickets.notna().all() and (both.tickets == both.t).all()
    for _, r in both.iterrows():
        assert (r.wells == 0) == (r.w == 0)
        assert abs(r.wells - r.w) <= 0.05 * r.w


def test_table_profile_matches_pandas(spark, sf001):
    prof = profile.table_profile(spark, sf001).toPandas()
    pdf = pd.read_parquet(f"{sf001}/cell_capacity.parquet")
    part = prof[prof.table_name == "cell_capacity"].set_index("column_name")
    for col in pdf.columns:
        assert part.loc[col, "row_count"] == len(pdf)
        assert part.loc[col, "null_count"] == pdf[col].isna().sum()
        assert part.loc[col, "distinct_count"] == pdf[col].dropna().nunique()


def test_ledger_split_and_mutual_information(spark, sf001):
    split = features.ledger_random_split(spark, sf001).toPandas()
    n = len(split)
    share = (split.split == "test").mean()
    assert split.posting_id.is_unique and abs(share - 0.2) <= 3 * math.sqrt(0.16 / n)
    mi = features.ledger_mutual_information(spark, sf001).toPandas()
    assert mi.selected.sum() == 4 and (mi.mutual_information >= 0).all()


def test_validation_split_counts(spark, sf001):
    parts = features.validation_ordered_split(spark, sf001).toPandas()
    fit, valid = parts[parts.part == "fit"], parts[parts.part == "valid"]
    assert len(fit) == int(0.8 * len(parts))
    assert fit.fiscal_month.max() <= valid.fiscal_month.min()


def test_core_plans_stay_in_the_jvm_and_prune_columns(spark, sf001):
    for name in ["journal_operating_days", "ticket_fact_monthly", "revenue_reconciliation", "activity_revenue_panel"]:
        plan = QUERIES[name](spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "EvalPython" not in plan, name
    fact_plan = QUERIES["ticket_fact_monthly"](spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ticket_status" not in fact_plan and "well_geometry" not in fact_plan
