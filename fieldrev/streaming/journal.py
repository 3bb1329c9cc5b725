"""Operating days maintained while journal entries arrive, late ones included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fieldrev.operators.intervals import day_bucket_summaries, days_from_buckets, merge_day_buckets
from fieldrev.sources.schemas import JOURNAL_INTERVALS
from fieldrev.streaming.partials import read_partials, start_partials_stream


def start_operating_days_stream(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    merge_every: int = 64,
) -> StreamingQuery:
    """Stream journal files and keep per-(activity, start date) summaries.

    No watermark is set: an entry logged weeks late still lands in its
    bucket, and because the result is re-derived from merged buckets, the
    activity's earlier days are replaced rather than added to.
    """
    return start_partials_stream(
        spark, source_dir, JOURNAL_INTERVALS, state_dir, day_bucket_summaries, merge_day_buckets,
        max_files_per_trigger, available_now, merge_every,
    )


def operating_days_now(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current operating days per activity from all entries so far."""
    return days_from_buckets(merge_day_buckets(read_partials(spark, state_dir)))
