import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldrev.operators.reconcile import align_sources, key_overlap, match_tickets, unmatched
from fieldrev.plans.reconciliation import revenue_gaps, source_correlation


def test_gaps_from_aligned_months(spark):
    tickets = spark.createDataFrame(
        [("APG", dt.date(2022, 9, 1), 10.0), ("APG", dt.date(2022, 10, 1), 100.0), ("APG", dt.date(2022, 11, 1), 200.0)],
        "geounit string, month date, tickets_revenue double",
    )
    ledger = spark.createDataFrame(
        [("APG", dt.date(2022, 10, 1), 150.0), ("APG", dt.date(2022, 12, 1), 30.0), ("QTG", dt.date(2022, 10, 1), 40.0)],
        "geounit string, month date, ledger_revenue double",
    )
    aligned = align_sources([(tickets, ["tickets_revenue"]), (ledger, ["ledger_revenue"])], ["geounit", "month"])
    aligned = aligned.where(F.col("month") >= F.lit(dt.date(2022, 10, 1)))
    assert aligned.count() == 4
    gaps = {r.geounit: r for r in revenue_gaps(aligned).collect()}
    assert (gaps["QTG"].tickets_total, gaps["QTG"].ledger_total, gaps["QTG"].difference) == (0.0, 40.0, 40.0)
    assert gaps["QTG"].difference_pct is None
    assert (gaps["APG"].difference, gaps["APG"].difference_pct) == (-120.0, pytest.approx(-40.0))
    corr = {r.geounit: (r.n, r.r) for r in source_correlation(aligned).collect()}
    assert corr["QTG"] == (1, None) and corr[None][0] == 4


def test_unmatched_keys_both_ways(spark):
    tickets = spark.createDataFrame(
        [("4410297.K7M2.0A1B2C3D",), ("5530118.RT4.77F0",), ("5530118.RT4.99AA",), (None,)], "ticket_id string"
    )
    ledger = spark.createDataFrame([("4410297.K7M21",), ("5530118.RT4.adj",), (None,)], "ticket_number string")
    only_t = unmatched(tickets, "ticket_id", ledger, "ticket_number").collect()
    only_l = unmatched(ledger, "ticket_number", tickets, "ticket_id").collect()
    assert [(r.base_ticket, r.ticket_id) for r in only_t] == [("4410297.K7M2", "4410297.K7M2.0A1B2C3D")]
    assert [(r.base_ticket, r.ticket_number) for r in only_l] == [("4410297.K7M21", "4410297.K7M21")]
    counts = key_overlap(tickets, "ticket_id", ledger, "ticket_number").first()
    assert (counts.tickets_only, counts.ledger_only, counts.matched) == (1, 1, 1)


def test_matching_by_ticket_keeps_both_totals(spark):
    """Made-up rows: fractions of a cent, rows without an id on both sides, and a ticket posted before its month."""
    month = lambda m: dt.date(2024, m, 1)
    tickets = spark.createDataFrame(
        [("1.A.X", month(3), 0.004), ("1.A.Y", month(2), 0.004), ("2.B", None, None), (None, month(1), 7.0), ("3.C.Z", month(5), -1.0)],
        "ticket_id string, fiscal_month date, net_value double",
    )
    ledger = spark.createDataFrame(
        [("1.A", month(4), 10.0), (None, month(2), 5.0), (None, None, 0.5), ("3.C.Q", month(4), 2.25), ("9", month(1), None)],
        "ticket_number string, month_date date, revenue double",
    )
    got = {r.base_ticket: tuple(r)[1:] for r in match_tickets(tickets, ledger).collect()}
    assert got == {
        "1.A": ("matched", month(2), month(4), 2, 0.01, 10.0, 9.99),
        "2.B": ("tickets_only", None, None, None, 0.0, 0.0, 0.0),
        None: ("no_number", month(1), month(2), 1, 7.0, 5.5, -1.5),
        "3.C": ("matched", month(5), month(4), -1, -1.0, 2.25, 3.25),
        "9": ("ledger_only", None, month(1), None, 0.0, 0.0, 0.0),
    }
