"""Rebuilding all output tables in one run.

Each run writes its tables into a folder of its own and then adds its name to
a short list.  Readers take the last run on that list, so they see either
all old tables or all new ones, also if a run stops half way.  Folders of
earlier runs stay; whoever owns the output folder may clear them.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrev.functions.stats import MONEY
from fieldrev.operators.allocation import ticket_fact
from fieldrev.plans.features import ledger_features
from fieldrev.plans.journal import journal_operating_days
from fieldrev.plans.reconciliation import unmatched_ledger_numbers, unmatched_ticket_ids
from fieldrev.plans.tickets import cleaned_tickets
from fieldrev.session import scratch_dir
from fieldrev.sources import write_table

#: The output tables in order of dependence, each with the column whose sum is checked.
CONTROL_COLUMNS = {
    "activity_days": "operating_days",
    "ticket_fact": "tickets_revenue",
    "unmatched_ticket_ids": None,
    "unmatched_ledger_numbers": None,
    "ledger_features": "revenue",
}


def write_outputs(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write every output table and publish them together; returns the run's name."""
    run = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    path = lambda name: os.path.join(out_dir, "runs", run, name)
    days = write_table(journal_operating_days(spark, data_dir), path("activity_days"))
    # The fact takes the written days, so a lost executor doesn't cost the journal's work again.
    write_table(ticket_fact(cleaned_tickets(spark, data_dir), spark.read.parquet(days)), path("ticket_fact"))
    write_table(unmatched_ticket_ids(spark, data_dir).select("ticket_id"), path("unmatched_ticket_ids"))
    write_table(unmatched_ledger_numbers(spark, data_dir).select("ticket_number"), path("unmatched_ledger_numbers"))
    write_table(ledger_features(spark, data_dir), path("ledger_features"))
    spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("append").json(os.path.join(out_dir, "published"))
    return run


def last_run(spark: SparkSession, out_dir: str) -> str:
    """The name of the run whose tables count."""
    return spark.read.schema("run string").json(os.path.join(out_dir, "published")).agg(F.max("run")).first()[0]


def read_output(spark: SparkSession, out_dir: str, name: str, run: str | None = None) -> DataFrame:
    """An output table as the last published run (or ``run``) wrote it."""
    return spark.read.parquet(os.path.join(out_dir, "runs", run or last_run(spark, out_dir), name))


def control_totals(spark: SparkSession, out_dir: str, run: str) -> DataFrame:
    """Rows and checked sum of each table of a run, read back from what was written."""

    def total(name: str, column: str | None) -> DataFrame:
        amount = F.coalesce(F.sum(F.col(column).cast(MONEY)), F.lit(0)) if column else F.lit(None)
        return read_output(spark, out_dir, name, run).agg(
            F.count(F.lit(1)).alias("row_count"), amount.cast("double").alias("control_total")
        ).select(F.lit(name).alias("table_name"), "row_count", "control_total")

    return reduce(DataFrame.unionByName, [total(*table) for table in CONTROL_COLUMNS.items()])


def rebuild_all_outputs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild all output tables; one row for each with its row count and control total."""
    out_dir = out_dir or scratch_dir(spark, "outputs")
    return control_totals(spark, out_dir, write_outputs(spark, data_dir, out_dir))
