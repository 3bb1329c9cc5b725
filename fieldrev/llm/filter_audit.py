"""What each text filter removes, in every order that the filters could run in.

Documents arrive as a stream of files.  For each one the job notes which
filters it fails, as a bit mask, and counts documents per part and mask.
Whether a document is a copy depends on all documents: only the smallest id
of a text is its original.  The state keeps that id for each text.  When a
smaller one arrives, the former original turns into a copy: its old mask is
retracted from the counters and the new one added.  After the last file the
counters, 32 for each part, answer all questions about order.
"""

from __future__ import annotations

import os
import uuid
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrev.llm.common import read_documents, words_of
from fieldrev.session import scratch_dir

#: The copy test's letter; it needs other documents, the rest only the text.
COPY = "E"
FILTERS = ("A", "B", "C", "D", COPY)
BIT = {name: 1 << i for i, name in enumerate(FILTERS)}
_LAST_ID = 2**63 - 1


def failed_filters(text: Column) -> Column:
    """Bit mask of the filters that a text fails by itself.

    A: under 100 words.  B: under 80 % of the words are distinct.  C: over
    10 % of the code points are A to Z.  D: holds one of ``#$%&*|``.
    """
    words, chars = words_of(text), F.char_length(text)
    capitals = chars - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))
    tests = {
        "A": F.size(words) < 100,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 80,
        "C": capitals * 100 > chars * 10,
        "D": text.rlike(r"[#$%&*|]"),
    }
    mask = F.lit(0)
    for name, fails in tests.items():
        mask = mask + F.when(fails, BIT[name]).otherwise(0)
    return mask


def _text_groups(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A micro-batch as one row per distinct text, part and label, with its size and smallest id.

    Copies are combined before the shuffle, so a text with very many of them
    weighs no more than others.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        F.unhex(F.sha2(text, 256)).alias("text_key"),
        F.coalesce("lang", F.lit("")).alias("part"),
        failed_filters(text).alias("mask"),
    )
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"),
    )
    return (
        rows.join(marks, "doc_id", "left")
        .na.fill(False, ["good", "toxic"])
        .groupBy("text_key", "part", "mask", "good", "toxic")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.coalesce("doc_id", F.lit(_LAST_ID))).alias("first_id"))
    )


def _originals(groups: DataFrame, name: str) -> DataFrame:
    """The smallest id of each text, with what its document counts under."""
    return groups.groupBy("text_key").agg(F.min(F.struct("first_id", "part", "mask", "good", "toxic")).alias(name))


def _counter_changes(groups: DataFrame, seen: DataFrame) -> DataFrame:
    """Changes of the part counters that a batch's texts bring, given the texts of earlier batches."""
    copies = groups.select("part", F.col("mask").bitwiseOR(BIT[COPY]).alias("mask"), "good", "toxic", "n")
    pairs = _originals(groups, "new").join(_originals(seen, "old"), "text_key", "left").where(
        F.col("old").isNull() | (F.col("new.first_id") < F.col("old.first_id"))
    )

    def change(row: str, copy: bool, n: int) -> Column:
        mask = F.col(f"{row}.mask").bitwiseOR(BIT[COPY] if copy else 0)
        kept = [F.col(f"{row}.{name}").alias(name) for name in ("part", "good", "toxic")]
        return F.struct(*kept, mask.alias("mask"), F.lit(n).cast("long").alias("n"))

    # All documents count as copies first; a text's original is then moved.
    moves = F.array(change("new", True, -1), change("new", False, 1), change("old", False, -1), change("old", True, 1))
    moved = pairs.select(F.inline(F.when(F.col("old").isNull(), F.slice(moves, 1, 2)).otherwise(moves)))
    return copies.unionByName(moved).groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n")).where("n != 0")


def count_filter_masks(spark: SparkSession, source: str, labels: DataFrame, state_dir: str, files_per_batch: int) -> DataFrame:
    """Stream all files of ``source`` that ``state_dir`` hasn't seen yet; return the counters.

    ``source`` is a glob pattern for one or more Parquet files or folders with
    ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id``, ``quality``
    and ``toxic``.  The counters have one row for each ``part`` (language;
    null counts as an empty string), ``mask`` of failed filters, ``good`` and
    ``toxic``.

    A batch writes its texts and its counter changes under its own number,
    so one that is repeated after a stop replaces what it had written.  Later
    calls with the same ``state_dir`` take only new files.  Null texts are
    empty texts.  Rows without an id come after all others; of rows that
    repeat an id and text one is the original, the others are copies.
    """
    texts, changes = os.path.join(state_dir, "texts"), os.path.join(state_dir, "changes")

    def take(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        _text_groups(batch, labels).write.mode("overwrite").parquet(f"{texts}/batch={number}")
        groups = session.read.parquet(f"{texts}/batch={number}")
        # Batch numbers follow each other without gaps.
        earlier = [f"{texts}/batch={i}" for i in range(number)]
        seen = session.read.schema(groups.schema).parquet(*earlier) if earlier else groups.limit(0)
        _counter_changes(groups, seen).write.mode("overwrite").parquet(f"{changes}/batch={number}")

    stream = (
        spark.readStream.schema("doc_id long, text string, lang string")
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )
    query = (
        stream.writeStream.foreachBatch(take)
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    counters = "part string, mask int, good boolean, toxic boolean, n long"
    found = spark.read.schema(counters).parquet(f"{changes}/batch=*")
    return found.groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n")).where("n != 0")


def order_report(counters: DataFrame) -> DataFrame:
    """Effect of every filter at every step of all orders, from counters per part and mask.

    ``shapley`` sums over all orders what the step's filter removes: in n! /
    k orders it comes first among the k filters that a document fails.
    """
    orders = ["".join(order) for order in permutations(FILTERS)]
    masks = counters.groupBy("part", "mask").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("n_good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("n_toxic"),
    )
    steps = masks.withColumn("filter_order", F.explode(F.array(*map(F.lit, orders)))).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step")
    )
    own, before = F.lit(0), F.lit(0)
    for name in FILTERS:
        place = F.instr("filter_order", name)
        own = own + F.when(place == F.col("step"), BIT[name]).otherwise(0)
        before = before + F.when(place < F.col("step"), BIT[name]).otherwise(0)
    fails, gone = F.col("mask").bitwiseAND(own) != 0, F.col("mask").bitwiseAND(before) != 0

    def count(which: Column, of: str = "n") -> Column:
        return F.sum(F.when(which, F.col(of)).otherwise(0)).cast("long")

    share = F.lit(len(orders)) / F.greatest(F.bit_count("mask"), F.lit(1))
    return steps.groupBy("part", "filter_order", "step").agg(
        count(~fails & ~gone).alias("kept"),
        count(fails & ~gone).alias("removed"),
        count(fails & gone).alias("redundant"),
        count(F.col("mask") == own).alias("unique_fails"),
        count(fails & ~gone, "n_good").alias("good_lost"),
        count(fails & ~gone, "n_toxic").alias("toxic_lost"),
        F.sum(F.when(fails, F.col("n") * share.cast("long")).otherwise(0)).cast("long").alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """The report over all documents, streamed in about ``batches`` micro-batches."""
    files = len(read_documents(spark, data_dir).inputFiles())
    state = f"{scratch_dir(spark, 'llm')}/filter-audit-{uuid.uuid4().hex}"
    labels = read_documents(spark, data_dir, "labels")
    return order_report(count_filter_masks(spark, f"{data_dir}/documents[.]parquet", labels, state, -(-files // batches)))
