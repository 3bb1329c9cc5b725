"""Micro-batch partials written idempotently under their batch id, and merged from time to time.

Partials lie in eras.  An era begins with the merged state of the one before
and takes one partial for each further batch, so reading the latest era gives
the whole state and its cost doesn't grow with the age of the stream.  An era
counts once its number is on a short list, which happens after its first
partial is complete.  Earlier eras are never read again and may be cleared.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def _partials(state_dir: str, era: int) -> str:
    return os.path.join(state_dir, "partials", str(era))


def _eras(spark: SparkSession, state_dir: str) -> list[int]:
    """The first batch of each era; there is one era for every ``merge_every`` batches."""
    try:
        listed = spark.read.schema("era long").json(os.path.join(state_dir, "eras"))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return [0]
    return [0, *(row["era"] for row in listed.distinct().collect())]


def start_partials_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    state_dir: str,
    summarise: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    merge_every: int = 64,
) -> StreamingQuery:
    """Stream Parquet files from ``source_dir`` and write one partial per batch.

    Files are taken oldest first.  ``summarise`` turns a micro-batch into a
    partial; it is written under its batch id with overwrite, so a batch
    replayed after a stop replaces its own output.  ``merge`` turns partials
    into one of the same columns; it runs after ``merge_every`` batches.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    eras = _eras(spark, state_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        era = max(first for first in eras if first <= batch_id)
        summarise(batch).write.mode("overwrite").parquet(os.path.join(_partials(state_dir, era), f"batch_id={batch_id}"))
        following = batch_id + 1
        if following - era >= merge_every and following not in eras:
            merged = merge(spark.read.parquet(_partials(state_dir, era)).drop("batch_id"))
            merged.write.mode("overwrite").parquet(os.path.join(_partials(state_dir, following), f"batch_id={batch_id}"))
            listed = spark.createDataFrame([(following,)], "era long").coalesce(1)
            listed.write.mode("append").json(os.path.join(state_dir, "eras"))
            eras.append(following)

    writer = reader.parquet(source_dir).writeStream.foreachBatch(write_batch)
    writer = writer.option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_partials(spark: SparkSession, state_dir: str) -> DataFrame:
    """Partials that together hold everything streamed so far."""
    return spark.read.parquet(_partials(state_dir, max(_eras(spark, state_dir)))).drop("batch_id")
