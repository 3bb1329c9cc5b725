"""The monthly fact on a hand-derived journal and ticket set."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldrev.operators.aggregates import monthly_totals
from fieldrev.operators.allocation import allocate_days, revenue_audit, ticket_fact, zero_revenue_groups
from fieldrev.operators.cleaning import clean_tickets, remaining_nulls
from fieldrev.operators.intervals import operating_days
from fieldrev.operators.skew import hot_keys, split_lookup_join
from fieldrev.sources.schemas import FIELD_TICKETS, JOURNAL_INTERVALS
from tests.test_operating_days import CASES


def d(y, m, day):
    return dt.datetime(y, m, day)


def journal(spark):
    data = [(i, a, "G", s, e, d(2023, 3, 1)) for i, (a, s, e) in enumerate(CASES)]
    return spark.createDataFrame(data, JOURNAL_INTERVALS)


def tickets(spark):
    base = {c: "x" for c in FIELD_TICKETS.names}
    specs = [
        ("t1", "act1", d(2023, 1, 25), "w1", 100.0),
        ("t2", "act1", d(2023, 1, 26), "w2", 200.0),
        ("t3", "act2", d(2023, 1, 31), None, None),
        ("t4", "act9", d(2023, 12, 26), "w1", 50.0),
        ("t5", None, d(2024, 2, 10), "w3", 0.0),
        ("t6", "act2", None, "w1", 70.0),
    ]
    rows = []
    for tid, act, end, well, value in specs:
        r = dict(base, ticket_id=tid, activity_id=act, well_name=well, start_ts=end, end_ts=end, net_value=value)
        rows.append(tuple(r[c] for c in FIELD_TICKETS.names))
    return spark.createDataFrame(rows, FIELD_TICKETS)


def test_cleaning_leaves_only_times_null(spark):
    cleaned = clean_tickets(tickets(spark))
    left = remaining_nulls(cleaned, ["start_ts", "end_ts"]).first().asDict()
    assert all(v == 0 for v in left.values())
    assert cleaned.count() == 6


def test_allocation_spreads_days_evenly(spark):
    rows = allocate_days(clean_tickets(tickets(spark)), operating_days(journal(spark)))
    got = {r.ticket_id: r.operating_days for r in rows.collect()}
    assert got == {"t1": 2.0, "t2": 2.0, "t3": 1.5, "t4": None, "t5": None, "t6": 1.5}


def test_fact_groups_and_audit(spark):
    cleaned = clean_tickets(tickets(spark))
    fact = ticket_fact(cleaned, operating_days(journal(spark)))
    got = {
        r.fiscal_month: (r.unique_well_count, r.tickets_revenue, r.operating_days, r.operating_cellmonth)
        for r in fact.collect()
    }
    assert got[dt.date(2023, 1, 1)] == (1, 100.0, 2.0, pytest.approx(2 / 31))
    assert got[dt.date(2023, 2, 1)] == (2, 200.0, 3.5, pytest.approx(0.125))
    assert got[dt.date(2024, 1, 1)] == (1, 50.0, 0.0, 0.0)
    assert got[dt.date(2024, 2, 1)] == (1, 0.0, 0.0, 0.0)
    audit = revenue_audit(cleaned, fact).first()
    assert (audit.revenue_before, audit.revenue_after, audit.difference, audit.conserved) == (420.0, 350.0, 70.0, False)
    assert zero_revenue_groups(fact).count() == 1


def test_exact_zero_for_cancelling_credits(spark):
    cleaned = clean_tickets(tickets(spark)).where(F.col("ticket_id") == "t1")
    credit = cleaned.withColumn("net_value", F.lit(-100.0))
    tiny = cleaned.withColumn("net_value", F.lit(0.1)).unionByName(cleaned.withColumn("net_value", F.lit(0.2)))
    minus = cleaned.withColumn("net_value", F.lit(-0.3))
    fact = ticket_fact(cleaned.unionByName(credit).unionByName(tiny).unionByName(minus), operating_days(journal(spark)))
    assert fact.first().tickets_revenue == 0.0


def test_split_lookup_join_equals_plain_join(spark):
    rows = spark.createDataFrame(
        [("hot", i) for i in range(300)] + [(f"k{i}", i) for i in range(30)] + [(None, 1)], "k string, v int"
    )
    lookup = spark.createDataFrame([("hot", 1.5), ("k1", 2.0), ("k2", 3.0)], "k string, x double")
    counts = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    heavy = hot_keys(counts, "k", "n", max_hot_keys=4)
    assert [r.k for r in heavy.collect()] == ["hot"]
    got = sorted(split_lookup_join(rows, lookup, "k", heavy).collect(), key=lambda r: (str(r.k), r.v))
    want = sorted(rows.join(lookup, "k", "left").collect(), key=lambda r: (str(r.k), r.v))
    assert [tuple(r) for r in got] == [tuple(r) for r in want]


def test_fractions_of_a_cent_add_up(spark):
    rows = [("APG", dt.date(2024, 3, 1), 0.004)] * 5
    df = spark.createDataFrame(rows, "geounit string, month date, value double")
    assert monthly_totals(df, ["geounit", "month"], {"total": "value"}, {"total"}).first()["total"] == 0.02
