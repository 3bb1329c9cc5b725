"""Mixing sources to target weights that change over the course of training.

Each source has a weight schedule over training time, from 0 to 1.  The
schedule's integral is the source's weight in the whole mix, which fixes how
many words the mix takes from it.  Its running integral says how many of
these words are wanted by any moment; the inverse gives every document the
moment at which its source's demand reaches it.  Sorted by these positions,
the documents follow all schedules at once.

Only DataFrame functions are used.  Running totals are built from sums per
bucket of hashed ids, so a source of any size is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldrev.llm.common import read_documents, words_of
from fieldrev.session import staged
from fieldrev.operators.encoding import rank_dictionary

#: Straight lines between (time, weight) points; times run from 0 to 1.
Schedule = Sequence[tuple[float, float]]

#: Weights 5, 2 and 1 on average: heavy sources lead at the start, light ones gain towards the end.
SCHEDULES: tuple[Schedule, ...] = (
    ((0.0, 6.0), (1.0, 4.0)),
    ((0.0, 1.0), (0.5, 3.0), (1.0, 1.0)),
    ((0.0, 0.5), (1.0, 1.5)),
)

#: Sources are spread over this many ranges of hashed ids.
BUCKET_BITS = 12


def integral(schedule: Schedule) -> float:
    """The area under a schedule: the source's weight in the whole mix."""
    return sum((t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]))


def segments(schedule: Schedule) -> Column:
    """A schedule's lines, scaled to an area of 1, each with the area ``before`` it."""
    total, before, lines = integral(schedule), 0.0, []
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]):
        area = (t1 - t0) * (w0 + w1) / 2
        if area:
            line = {"before": before / total, "start": t0, "end": t1, "weight": w0 / total, "slope": (w1 - w0) / (t1 - t0) / total}
            lines.append(F.struct(*[F.lit(float(value)).alias(name) for name, value in line.items()]))
        before += area
    return F.array(*lines)


def time_of_demand(share: Column, lines: Column) -> Column:
    """The time by which ``share`` (0 to 1) of a source's words is wanted: the running integral's inverse.

    ``lines`` are the schedule's :func:`segments`.
    """
    line = F.try_element_at(F.filter(lines, lambda x: x["before"] <= share), F.lit(-1))
    rest = share - line["before"]
    # The root of weight * t + slope * t^2 / 2 = rest that also holds for a flat line.
    root = F.sqrt(F.greatest(line["weight"] * line["weight"] + line["slope"] * rest * 2, F.lit(0.0)))
    return F.least(line["start"] + F.coalesce(F.try_divide(rest * 2, line["weight"] + root), F.lit(0.0)), line["end"])


def source_targets(totals: DataFrame, schedules: Sequence[Schedule], volume: float, max_repeats: int) -> DataFrame:
    """Add ``lines`` (the schedule) and ``target`` to one row per source with its ``source_size``.

    Sources take the schedules in turn, by code point with null last, and
    share ``volume`` times all words by weight.  A target stops at
    ``max_repeats`` times its source's size; what is over goes to the other
    sources by weight, until no target is above.
    """
    named = rank_dictionary(totals.where("source is not null"), ["source"]).select(
        F.col("value").alias("source"), F.col("code").alias("place")
    )
    placed = totals.join(named, "source", "left").withColumn("place", F.coalesce("place", F.lit(named.count())))
    weights = F.array(*[F.lit(integral(s)) for s in schedules])
    sources = staged(
        placed.withColumn("cycle", F.col("place") % len(schedules))
        .withColumn("weight", F.get(weights, F.col("cycle")))
        .withColumn("most", (F.col("source_size") * max_repeats).cast("double"))
        .drop("place"),
        "sources",
    )
    level, full = 0.0, -1
    while True:
        # Words for each unit of weight, after the sources that are full have taken all they may.
        is_full = F.col("most") <= F.col("weight") * F.lit(level)
        now = sources.agg(
            F.count_if(is_full).alias("full"),
            (F.sum("source_size") * F.lit(volume) - F.sum(F.when(is_full, F.col("most")).otherwise(0.0))).alias("left"),
            F.sum(F.when(~is_full, F.col("weight")).otherwise(0.0)).alias("open"),
        ).first()
        if now["full"] == full or not now["open"]:
            break
        full, level = now["full"], max(level, now["left"] / now["open"])
    target = F.col("most") if not now["open"] else F.least(F.col("most"), F.col("weight") * F.lit(level))
    lines = F.get(F.array(*map(segments, schedules)), F.col("cycle"))
    return sources.withColumn("target", target).withColumn("lines", lines).drop("weight", "most", "cycle")


def plan_curriculum(
    docs: DataFrame,
    schedules: Sequence[Schedule] = SCHEDULES,
    volume: float = 1.5,
    max_repeats: int = 2,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """How much of each document the mix takes, and when.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` and ``uses``: for each pass over the source that reaches the
    document, its ``position`` in training (0 to 1) and the ``words`` taken,
    counted from the text's start.  Only the last document of a source's last
    pass is cut, so a source gives exactly its target, rounded to a word.

    Documents of a source come in an order that a hash of the id and ``seed``
    fixes.  Null and empty texts have size 0 and no uses.  Rows that repeat an
    id count each time; null ids and null sources are values like any other.
    """
    sizes = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), F.size(words_of(F.col(text))).cast("long").alias("size")
    )
    hashed = F.xxhash64(F.lit(seed), "doc_id", "size")
    rows = staged(
        sizes.select(
            "*",
            # Never null, so that joins and windows share one exchange.
            F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source_key"),
            F.shiftrightunsigned(hashed, 64 - BUCKET_BITS).alias("bucket"),
            hashed.alias("place"),
        ),
        "sizes",
    )
    buckets = rows.groupBy("source_key", "bucket").agg(F.first("source").alias("source"), F.sum("size").alias("bucket_size"))
    totals = buckets.groupBy("source_key").agg(F.first("source").alias("source"), F.sum("bucket_size").alias("source_size"))
    targets = source_targets(totals, schedules, volume, max_repeats).drop("source")
    # At most 2^BUCKET_BITS rows for a source.
    earlier = Window.partitionBy("source_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        buckets.select("source_key", "bucket", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("bucket_start"))
        .join(targets, "source_key")
    )
    before = Window.partitionBy("source_key", "bucket").orderBy("place", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1
    )
    laid = rows.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0))).join(starts, ["source_key", "bucket"])
    first, most = F.col("bucket_start") + F.col("start"), F.round("target").cast("long")

    def use(turn: Column) -> Column:
        at = first + F.col("source_size") * turn
        words = F.greatest(F.least(F.col("size"), most - at), F.lit(0))
        position = time_of_demand(F.try_divide(at.cast("double"), F.col("target")), F.col("lines"))
        return F.struct(position.alias("position"), words.alias("words"))

    uses = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), use)
    return laid.select(
        "doc_id", "source", "size", "source_size", "target", F.filter(uses, lambda x: x["words"] > 0).alias("uses")
    )


def training_order(docs: DataFrame, **options) -> DataFrame:
    """One row per use of a document, range-sorted by training position.

    Takes the options of :func:`plan_curriculum`; ids must be unique here.
    Adds ``position`` and ``words`` to the columns of ``docs``, replacing
    columns of these names.
    """
    doc_id = options.get("doc_id", "doc_id")
    uses = plan_curriculum(docs, **options).select(F.col("doc_id").alias(doc_id), F.inline("uses"))
    return docs.drop("position", "words").join(uses, doc_id).orderBy("position", doc_id)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes from every document, in the order of first use; unused documents come last."""
    plan = plan_curriculum(read_documents(spark, data_dir).select("doc_id", "text", "source"))
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.aggregate("uses", F.lit(0).cast("long"), lambda total, use: total + use["words"]).alias("taken"),
        F.transform("uses", lambda use: use["position"]).alias("positions"),
    ).orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")
