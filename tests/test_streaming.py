"""Streams resume from their checkpoint and let late entries replace results."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from fieldrev.operators.intervals import operating_days
from fieldrev.plans.reports import monthly_ticket_revenue
from fieldrev.sources.schemas import FIELD_TICKETS, JOURNAL_INTERVALS
from fieldrev.streaming.journal import operating_days_now, start_operating_days_stream
from fieldrev.streaming.partials import read_partials
from fieldrev.streaming.revenue import revenue_now, start_revenue_stream
from tests.test_fact import tickets
from tests.test_operating_days import CASES


def land(df, folder):
    df.coalesce(1).write.mode("overwrite").parquet(folder)


def rows_of(frame):
    return sorted(tuple(r) for r in frame.collect())


def test_journal_stream_with_restart_and_late_entries(spark):
    root = tempfile.mkdtemp(prefix="fieldrev-stream-test-")
    landing, state = os.path.join(root, "landing"), os.path.join(root, "state")
    logged = [dt.datetime(2023, 2, 1) + dt.timedelta(days=i) for i in range(len(CASES))]
    data = [(i, a, "G", s, e, logged[i]) for i, (a, s, e) in enumerate(CASES)]
    full = spark.createDataFrame(data, JOURNAL_INTERVALS)
    # The first arrival holds every other entry; the rest are logged late.
    land(full.where(F.col("entry_id") % 2 == 0), os.path.join(landing, "a"))
    start_operating_days_stream(spark, os.path.join(landing, "*"), state).awaitTermination()
    early = {r.activity_id: r.operating_days for r in operating_days_now(spark, state).collect()}
    land(full.where(F.col("entry_id") % 2 == 1), os.path.join(landing, "b"))
    start_operating_days_stream(spark, os.path.join(landing, "*"), state).awaitTermination()
    # A third run finds nothing new and must not count anything twice.
    start_operating_days_stream(spark, os.path.join(landing, "*"), state).awaitTermination()
    assert rows_of(operating_days_now(spark, state)) == rows_of(operating_days(full))
    assert early != {r.activity_id: r.operating_days for r in operating_days(full).collect()}


def test_revenue_stream_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="fieldrev-stream-test-")
    landing, state = os.path.join(root, "landing"), os.path.join(root, "state")
    t = tickets(spark)
    land(t.limit(3), os.path.join(landing, "a"))
    land(t.subtract(t.limit(3)), os.path.join(landing, "b"))
    start_revenue_stream(spark, os.path.join(landing, "*"), state, max_files_per_trigger=1).awaitTermination()
    start_revenue_stream(spark, os.path.join(landing, "*"), state).awaitTermination()
    assert rows_of(revenue_now(spark, state)) == rows_of(monthly_ticket_revenue(spark.createDataFrame(t.collect(), FIELD_TICKETS)))


def test_merged_partials_hold_the_whole_state(spark):
    root = tempfile.mkdtemp(prefix="fieldrev-stream-test-")
    landing, state = os.path.join(root, "landing"), os.path.join(root, "state")
    t = spark.createDataFrame(tickets(spark).collect() * 5, FIELD_TICKETS)
    t.repartition(5).write.parquet(os.path.join(landing, "a"))
    start = lambda: start_revenue_stream(
        spark, os.path.join(landing, "*"), state, max_files_per_trigger=1, merge_every=2
    ).awaitTermination()
    start()
    assert rows_of(revenue_now(spark, state)) == rows_of(monthly_ticket_revenue(t))
    t.write.parquet(os.path.join(landing, "b"))
    start()
    assert rows_of(revenue_now(spark, state)) == rows_of(monthly_ticket_revenue(t.union(t)))
    eras = sorted(int(name) for name in os.listdir(os.path.join(state, "partials")))
    assert len(eras) > 2
    # What the latest era doesn't hold any more is never read.
    assert all(f"/partials/{eras[-1]}/" in name for name in read_partials(spark, state).inputFiles())
    assert len(os.listdir(os.path.join(state, "partials", str(eras[-1])))) <= 2
