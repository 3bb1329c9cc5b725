import datetime as dt

import pytest

from fieldrev import functions as fx


def rows(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_fiscal_month_cutoff(spark):
    cases = [
        (dt.datetime(2023, 1, 25, 23, 59, 59), dt.date(2023, 1, 1)),
        (dt.datetime(2023, 1, 26), dt.date(2023, 2, 1)),
        (dt.datetime(2023, 1, 31, 10), dt.date(2023, 2, 1)),
        (dt.datetime(2023, 12, 26), dt.date(2024, 1, 1)),
        (dt.datetime(2024, 2, 29), dt.date(2024, 3, 1)),
        (None, None),
    ]
    df = rows(spark, [c[0] for c in cases], "t timestamp_ntz")
    got = [r[0] for r in df.select(fx.fiscal_month("t")).collect()]
    assert got == [c[1] for c in cases]


def test_base_ticket(spark):
    pairs = [
        ("1050836.S5V13", "1050836.S5V9.9FC0EF33", False),
        ("1234567.ABC12", "1234567.ABC12.XYZ789", True),
        ("9876543.DEF45", "9876543.DEF45.123456", True),
        ("1122334.GHI67.extra", "1122334.GHI67.something_else", True),
        ("4410297.K7M21", "4410297.K7M2.0A1B2C3D", False),
        ("5530118.RT4.adj", "5530118.RT4.77F0", True),
    ]
    df = spark.createDataFrame(pairs, "a string, b string, m boolean")
    got = df.select((fx.base_ticket("a") == fx.base_ticket("b")).alias("x"), "m").collect()
    assert all(r.x == r.m for r in got)
    edge = rows(spark, ["abc", "a.", "a..b", None], "s string").select(fx.base_ticket("s")).collect()
    assert [r[0] for r in edge] == ["abc", "a.", "a.", None]


def test_parse_year_month(spark):
    df = rows(spark, ["2023/4", "2023/04", "2023/12", "2023/13", "junk"], "s string")
    got = [r[0] for r in df.select(fx.parse_year_month("s")).collect()]
    assert got == [dt.date(2023, 4, 1), dt.date(2023, 4, 1), dt.date(2023, 12, 1), None, None]


def test_pearson_and_p_value(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.0, 2.0), (4.0, 4.0)], "x double, y double")
    r = df.agg(fx.pearson("x", "y").alias("r"), fx.pair_count("x", "y").alias("n"))
    row = r.select("r", fx.pearson_p_value("r", "n").alias("p")).first()
    assert row.r == pytest.approx(0.8)
    assert row.p == pytest.approx(0.2)


def test_pearson_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 3.0), (1.0, 2.0)], "x double, y double")
    assert df.agg(fx.pearson("x", "y")).first()[0] is None


def test_p_value_needs_three_points(spark):
    df = spark.createDataFrame([(0.5, 2)], "r double, n long")
    assert df.select(fx.pearson_p_value("r", "n")).first()[0] is None


def test_pct_difference_zero_base(spark):
    df = spark.createDataFrame([(40.0, 0.0), (180.0, 300.0)], "v double, b double")
    got = [r[0] for r in df.select(fx.pct_difference("v", "b")).collect()]
    assert got[0] is None and got[1] == pytest.approx(-40.0)


def test_days_and_durations(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 2, 10), dt.datetime(2024, 2, 11, 12))], "s timestamp_ntz, e timestamp_ntz"
    )
    row = df.select(
        fx.days_in_month("s").alias("dim"), fx.inclusive_days("s", "e").alias("inc"),
        fx.duration_days("s", "e").alias("dur"), fx.quarter_label("s").alias("q"), fx.month_label("s").alias("m"),
    ).first()
    assert (row.dim, row.inc, row.dur, row.q, row.m) == (29, 2, 1.5, "2024Q1", "2024-02")
