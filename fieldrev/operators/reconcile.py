"""Aligning two monthly revenue series and finding unmatched ticket keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldrev.functions import base_ticket
from fieldrev.functions.stats import MONEY


def align_sources(sides: list[tuple[DataFrame, list[str]]], keys: list[str]) -> DataFrame:
    """Full outer join of several series on ``keys``; absent measures become 0.

    Each side is (frame, measure columns) and must already be one row per key,
    so the join cannot fan out.
    """
    joined = None
    measures: list[str] = []
    for frame, cols in sides:
        part = frame.select(*keys, *cols)
        joined = part if joined is None else joined.join(part, keys, "full")
        measures.extend(cols)
    return joined.na.fill(0.0, measures)


def one_id_per_base(ids: DataFrame, id_col: str) -> DataFrame:
    """(base_ticket, id): the greatest id of each base, nulls left out."""
    return (
        ids.where(F.col(id_col).isNotNull())
        .select(base_ticket(id_col).alias("base_ticket"), F.col(id_col))
        .groupBy("base_ticket")
        .agg(F.max(id_col).alias(id_col))
    )


def unmatched(left_ids: DataFrame, left_col: str, right_ids: DataFrame, right_col: str) -> DataFrame:
    """Bases of ``left`` that equal no base of ``right``, with the greatest left id."""
    left = one_id_per_base(left_ids, left_col)
    right = (
        right_ids.where(F.col(right_col).isNotNull())
        .select(base_ticket(right_col).alias("base_ticket"))
        .distinct()
    )
    return left.join(right, "base_ticket", "left_anti")


def key_overlap(left_ids: DataFrame, left_col: str, right_ids: DataFrame, right_col: str) -> DataFrame:
    """One row: bases only on the left, only on the right, and on both."""
    left = left_ids.where(F.col(left_col).isNotNull()).select(
        base_ticket(left_col).alias("base_ticket")
    ).distinct().withColumn("l", F.lit(True))
    right = right_ids.where(F.col(right_col).isNotNull()).select(
        base_ticket(right_col).alias("base_ticket")
    ).distinct().withColumn("r", F.lit(True))
    both = left.join(right, "base_ticket", "full")
    return both.agg(
        F.count_if(F.col("l") & F.col("r").isNull()).alias("tickets_only"),
        F.count_if(F.col("r") & F.col("l").isNull()).alias("ledger_only"),
        F.count_if(F.col("l") & F.col("r")).alias("matched"),
    )


def match_tickets(tickets: DataFrame, ledger: DataFrame) -> DataFrame:
    """Both sides' revenue ticket by ticket, and how late the ledger posted it.

    ``tickets`` has ``ticket_id``, ``fiscal_month`` and ``net_value``,
    ``ledger`` has ``ticket_number``, ``month_date`` and ``revenue``.  All rows
    are stacked and grouped by base ticket, so that rows without an id stay
    (as one group with status ``no_number``) and each side's revenue adds up
    to its input's.  Sums are exact before they are rounded to cents.
    """
    none = F.lit(None)

    def side(rows: DataFrame, key: str, month: str, value: str, own: str, other: str) -> DataFrame:
        return rows.select(
            base_ticket(key).alias("base_ticket"),
            F.col(month).alias(f"{own}_month"),
            none.cast("date").alias(f"{other}_month"),
            F.col(value).cast(MONEY).alias(f"{own}_revenue"),
            none.cast(MONEY).alias(f"{other}_revenue"),
            F.lit(own).alias("side"),
        )

    rows = side(tickets, "ticket_id", "fiscal_month", "net_value", "ticket", "ledger").unionByName(
        side(ledger, "ticket_number", "month_date", "revenue", "ledger", "ticket")
    )
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).alias(column)
    grouped = rows.groupBy("base_ticket").agg(
        F.min("ticket_month").alias("ticket_month"),
        F.min("ledger_month").alias("ledger_month"),
        total("ticket_revenue"),
        total("ledger_revenue"),
        F.count_if(F.col("side") == "ticket").alias("tickets"),
        F.count_if(F.col("side") == "ledger").alias("lines"),
    )
    status = (
        F.when(F.col("base_ticket").isNull(), "no_number")
        .when(F.col("lines") == 0, "tickets_only")
        .when(F.col("tickets") == 0, "ledger_only")
        .otherwise("matched")
    )
    cents = lambda value, name: F.round(value, 2).cast("double").alias(name)
    return grouped.select(
        "base_ticket",
        status.alias("status"),
        "ticket_month",
        "ledger_month",
        F.months_between(F.trunc("ledger_month", "MM"), "ticket_month").cast("int").alias("months_late"),
        cents(F.col("ticket_revenue"), "tickets_revenue"),
        cents(F.col("ledger_revenue"), "ledger_revenue"),
        cents(F.col("ledger_revenue") - F.col("ticket_revenue"), "difference"),
    )
