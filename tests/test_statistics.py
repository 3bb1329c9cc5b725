import math

import numpy as np
import pandas as pd
import pytest

from fieldrev.operators.aggregates import distinct_values, money_stats, value_counts
from fieldrev.operators.profiling import auto_histogram, describe, exact_quantiles, gaussian_kde, null_counts, table_profile


def test_describe_interpolates_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    row = describe(df).first()
    assert (row["count"], row.p25, row.p50, row.p75, row.min, row.max) == (4, 1.75, 2.5, 3.25, 1.0, 4.0)
    assert row.std == pytest.approx(np.std([1, 2, 3, 4], ddof=1))


def test_std_is_null_for_one_value(spark):
    row = describe(spark.createDataFrame([(5.0,)], "x double")).first()
    assert row.std is None and row.p50 == 5.0


def test_exact_quantiles_through_the_sketch_path(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.normal(size=3000), np.full(1500, 0.25)])
    pdf = pd.DataFrame({"g": rng.choice(["a", "b"], len(values)), "v": values})
    got = exact_quantiles(spark.createDataFrame(pdf), ["g"], "v", [0.1, 0.5, 0.9], accuracy=50).toPandas()
    for _, row in got.iterrows():
        want = np.quantile(pdf[pdf.g == row.g].v, [0.1, 0.5, 0.9])
        assert [row.q0, row.q1, row.q2] == pytest.approx(list(want))


def test_quantiles_of_odd_groups(spark):
    groups = {
        None: [1e300, -1e300, 5.0], "same start": (1.7e9 + np.arange(500) / 7).tolist(), "signs": [-3.0, -0.0, 0.0, 2.5, -1e-310],
        "endless": [1.0, float("inf"), float("inf"), 2.0], "none": [None], "one": [4.25],
    }
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, v double").repartition(7)
    for few in (True, False):
        got = {r.g: [r.q0, r.q1, r.q2] for r in exact_quantiles(df, ["g"], "v", [0.0, 0.3, 1.0], few_groups=few).collect()}
        assert got.keys() == groups.keys() - {"none"}
        assert got.pop("endless") == [1.0, pytest.approx(1.9), float("inf")]
        for g, values in got.items():
            assert values == pytest.approx(list(np.quantile(groups[g], [0.0, 0.3, 1.0]))), g


def test_summary_reads_its_input_once(spark, tmp_path):
    rng = np.random.default_rng(5)
    values = 1e9 + rng.normal(size=2000)
    spark.createDataFrame(pd.DataFrame({"x": values, "y": -values})).write.parquet(str(tmp_path / "t"))
    summary = describe(spark.read.parquet(str(tmp_path / "t")))
    rows = {r.column_name: r for r in summary.collect()}
    assert rows["x"].std == pytest.approx(np.std(values, ddof=1)) and rows["y"].mean == pytest.approx(-np.mean(values))
    plan = summary._jdf.queryExecution().executedPlan().toString()
    plan = plan[: plan.index("Initial Plan")] if "Initial Plan" in plan else plan
    assert "ReusedExchange" in plan


def test_value_counts_share_of_all_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "c string")
    got = {r.c: (r["count"], r.percentage) for r in value_counts(df, "c").collect()}
    assert got == {"a": (2, 50.0), "b": (1, 25.0)}
    assert distinct_values(df, "c").count() == 3


def test_money_median_half_cent_rounds_to_even(spark):
    df = spark.createDataFrame([("g", 0.01), ("g", 0.02), ("h", 0.03), ("h", 0.04)], "k string, v double")
    got = {r.k: r["median"] for r in money_stats(df, "k", "v").collect()}
    assert got == {"g": 0.02, "h": 0.04}


def test_histogram_counts_and_edges(spark):
    values = [float(v) for v in [1, 2, 2, 3, 3, 3, 4, 10]]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    bins = auto_histogram(df, "x").orderBy("bin").collect()
    assert sum(b["count"] for b in bins) == len(values)
    assert bins[0].lower == 1.0 and bins[-1].upper == 10.0
    sturges = 9.0 / (math.log2(8) + 1)
    iqr = np.quantile(values, 0.75) - np.quantile(values, 0.25)
    width = min(sturges, 2 * iqr * 8 ** (-1 / 3))
    assert len(bins) == math.ceil(9.0 / width)
    single = auto_histogram(spark.createDataFrame([(2.0,), (2.0,)], "x double"), "x").collect()
    assert [(b.lower, b.upper, b["count"]) for b in single] == [(1.5, 2.5, 2)]


def test_kde_matches_formula_and_is_null_when_constant(spark):
    values = [1.0, 2.0, 2.5, 4.0, 7.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = gaussian_kde(df, "x", points=5).orderBy("point").collect()
    h = np.std(values, ddof=1) * len(values) ** -0.2
    for r in got:
        want = sum(math.exp(-((r.x - v) ** 2) / (2 * h * h)) for v in values) / (len(values) * h * math.sqrt(2 * math.pi))
        assert r.density == pytest.approx(want)
    flat = gaussian_kde(spark.createDataFrame([(3.0,), (3.0,)], "x double"), "x").collect()
    assert len(flat) == 200 and all(r.density is None for r in flat)


def test_profile_and_null_counts_match_pandas(spark):
    pdf = pd.DataFrame({"a": ["x", "x", None, "Y"], "b": [1.0, None, None, 2.0]})
    df = spark.createDataFrame(pdf, "a string, b double")
    prof = {r.column_name: r for r in table_profile(df, "t").collect()}
    assert prof["a"].distinct_count == 2 and prof["a"].null_count == 1 and prof["a"].row_count == 4
    assert prof["b"].data_type == "double" and prof["b"].non_null_count == 2 and prof["b"].ordinal == 2
    assert {r.column_name: r.null_count for r in null_counts(df).collect()} == {"a": 1, "b": 2}
