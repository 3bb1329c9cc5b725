"""Operating days: journal intervals collapsed per activity.

An activity's intervals, ordered by (start, end, geounit), form chains: a
row continues the previous row's chain when its start date equals the
previous row's end date, otherwise it opens a new chain.  A chain counts
(last end date - first start date + 1) days and chains are summed, so
overlapping or re-entered intervals count again and a reversed interval
can make the count negative.

Because chained dates telescope, the total equals
``sum(end_date - start_date) + number_of_chains``.  Only the chain count
depends on order, and only through each row's predecessor.  The job finds
it in two aggregation steps instead of one sorted window per activity, so
no task ever has to sort all rows of a hot activity:

1. Rows are summarised per (activity, start date, geounit) with a plain
   mergeable hash aggregate and a map-side partial step.  Inside a day
   bucket every row starts on the same date ``d``, and the predecessor of
   every row but the bucket's last is another bucket row, so the number of
   chain starts inside the bucket is ``(k - 1) - (rows ending on d, not
   counting the last row)``.
2. The summaries, a handful per calendar day and activity, are merged per
   day and ordered per activity; a day's first row opens a chain unless
   the previous day's last row ends on this day's date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

from fieldrev.functions.dates import FISCAL_CUTOFF_DAY, fiscal_month

ACTIVITY_DAYS_COLUMNS = ["geounit", "activity_id", "oa_start", "oa_end", "operating_days"]


def usable_journal_rows(journal: DataFrame) -> DataFrame:
    """Rows that can enter the count: activity, start and end all present."""
    return journal.where(
        F.col("activity_id").isNotNull()
        & F.col("start_ts").isNotNull()
        & F.col("end_ts").isNotNull()
    )


def null_time_rows(journal: DataFrame) -> DataFrame:
    """Rows set aside from the count: an activity but a missing start or end."""
    return journal.where(
        F.col("activity_id").isNotNull()
        & (F.col("start_ts").isNull() | F.col("end_ts").isNull())
    )


# Timestamps are microseconds since the epoch; the shift makes every value
# Spark can hold (years 1 to 9999) a non-negative number below 2**59.
_MICROS_SHIFT = 2**58
_PAIR_BASE = 2**59


def _micros(column, dtype: DataType):
    """Microseconds since the epoch, on the column's own time scale."""
    if isinstance(dtype, TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), column)
    return F.unix_micros(column)


def _from_micros(micros, dtype: DataType):
    """The inverse of :func:`_micros`."""
    if isinstance(dtype, TimestampNTZType):
        return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.timestamp_micros(micros)


def _pair_key(first, second, dtype: DataType):
    """An exact decimal that orders rows like the pair (first, second).

    Aggregation buffers holding strings or structs force Spark into a
    sort-based aggregate; a decimal keeps the map-side step a hash
    aggregate while comparing exactly like the two timestamps in turn.
    """
    def shifted(column):
        return (_micros(column, dtype) + F.lit(_MICROS_SHIFT)).cast("decimal(18,0)")

    return (shifted(first) * F.lit(_PAIR_BASE).cast("decimal(18,0)") + shifted(second)).cast("decimal(38,0)")


def _second_of_pair(key, dtype: DataType):
    """The second timestamp of a :func:`_pair_key`."""
    micros = (key % F.lit(_PAIR_BASE).cast("decimal(18,0)")).cast("bigint") - F.lit(_MICROS_SHIFT)
    return _from_micros(micros, dtype)


def day_bucket_summaries(journal: DataFrame) -> DataFrame:
    """Mergeable per-(activity, start date, geounit) summaries of the usable rows.

    Sums and counts add up, and the earliest and latest (start, end) pairs
    are kept as exact decimal keys, so summaries of any split of the rows
    merge exactly with :func:`merge_day_buckets`.  The geounit is part of
    the grouping key rather than an aggregated value, which keeps every
    buffer fixed-width and the partial aggregate hash-based.
    """
    rows = usable_journal_rows(journal).select(
        "activity_id",
        "geounit",
        "start_ts",
        "end_ts",
        F.to_date("start_ts").alias("sd"),
        F.to_date("end_ts").alias("ed"),
    )
    key = _pair_key(F.col("start_ts"), F.col("end_ts"), rows.schema["end_ts"].dataType)
    return rows.groupBy("activity_id", "sd", "geounit").agg(
        F.count(F.lit(1)).alias("k"),
        F.sum(F.datediff("ed", "sd")).cast("bigint").alias("span"),
        F.count_if(F.col("ed") == F.col("sd")).alias("ends_same_day"),
        F.max(key).alias("last_key"),
        F.min(key).alias("first_key"),
        F.min("start_ts").alias("first_start"),
    )


def merge_day_buckets(summaries: DataFrame) -> DataFrame:
    """Combine several summaries of the same (activity, start date, geounit)."""
    return summaries.groupBy("activity_id", "sd", "geounit").agg(
        F.sum("k").alias("k"),
        F.sum("span").alias("span"),
        F.sum("ends_same_day").alias("ends_same_day"),
        F.max("last_key").alias("last_key"),
        F.min("first_key").alias("first_key"),
        F.min("first_start").alias("first_start"),
    )


def chained_days(buckets: DataFrame) -> DataFrame:
    """One row per activity and start date, with the number of ``chains`` that start there.

    The summaries are few per activity and calendar day, so they are
    clustered by activity once; the day merge, the chain test against the
    previous day and any per-activity totals all run on that clustering.
    A day's first row opens a chain unless the previous day's last row ends
    on this day's date.
    """
    time_type = buckets.schema["first_start"].dataType
    by_activity = buckets.repartition("activity_id")
    day = Window.partitionBy("activity_id", "sd")
    first_in_day = Window.partitionBy("activity_id", "sd").orderBy(
        "first_key", F.col("geounit").isNull(), "geounit"
    )
    days = (
        by_activity.select(
            "activity_id",
            "sd",
            F.col("geounit").alias("first_geounit"),
            F.sum("k").over(day).alias("k"),
            F.sum("span").over(day).alias("span"),
            F.sum("ends_same_day").over(day).alias("ends_same_day"),
            _second_of_pair(F.max("last_key").over(day), time_type).alias("last_end"),
            F.min("first_start").over(day).alias("first_start"),
            F.row_number().over(first_in_day).alias("rank_in_day"),
        )
        .where(F.col("rank_in_day") == 1)
        .withColumn("last_ed", F.to_date("last_end"))
    )
    last_ends_same_day = F.when(F.col("last_ed") == F.col("sd"), 1).otherwise(0)
    inner_starts = (F.col("k") - 1) - (F.col("ends_same_day") - last_ends_same_day)
    per_activity = Window.partitionBy("activity_id").orderBy("sd")
    prev_last_ed = F.lag("last_ed").over(per_activity)
    head_starts = F.when(prev_last_ed.isNull() | (prev_last_ed != F.col("sd")), 1).otherwise(0)
    return days.select(
        "activity_id",
        "sd",
        "span",
        "last_end",
        "first_geounit",
        "first_start",
        (inner_starts + head_starts).alias("chains"),
    )


def days_from_buckets(buckets: DataFrame) -> DataFrame:
    """Activity days from the summaries of each (activity, start date, geounit)."""
    return chained_days(buckets).groupBy("activity_id").agg(
        F.min_by("first_geounit", "sd").alias("geounit"),
        F.min("first_start").alias("oa_start"),
        F.max_by("last_end", "sd").alias("oa_end"),
        (F.sum("span") + F.sum("chains")).cast("bigint").alias("operating_days"),
    ).select(*ACTIVITY_DAYS_COLUMNS)


def operating_days(journal: DataFrame) -> DataFrame:
    """One row per activity: geounit, oa_start, oa_end and operating_days.

    ``geounit`` and ``oa_start`` are the first row's, ``oa_end`` the
    last-starting row's end, which need not be the latest end.  Rows with a
    null activity are ignored and rows with a null time are set aside (see
    :func:`null_time_rows`).  The result does not depend on input order.
    """
    return days_from_buckets(day_bucket_summaries(journal))


def covered_spans(journal: DataFrame) -> DataFrame:
    """(activity_id, first_day, last_day): the dates that an activity's intervals cover, each in one span only.

    An interval covers its start date, its end date and all between; one that
    ends on an earlier date covers none.  Only the latest end date of each
    start date matters, so rows are reduced to one per activity and start
    date before they are put in order.  Each then adds the dates after all
    earlier ends.
    """
    spans = (
        usable_journal_rows(journal)
        .select("activity_id", F.to_date("start_ts").alias("sd"), F.to_date("end_ts").alias("ed"))
        .where(F.col("ed") >= F.col("sd"))
        .groupBy("activity_id", "sd")
        .agg(F.max("ed").alias("ed"))
    )
    earlier = Window.partitionBy("activity_id").orderBy("sd").rowsBetween(Window.unboundedPreceding, -1)
    first_new = F.greatest("sd", F.date_add(F.max("ed").over(earlier), 1))
    return spans.select("activity_id", first_new.alias("first_day"), F.col("ed").alias("last_day")).where("first_day <= last_day")


def covered_days(journal: DataFrame) -> DataFrame:
    """(activity_id, calendar_days): the number of distinct dates that an activity's intervals cover."""
    return covered_spans(journal).groupBy("activity_id").agg(
        F.sum(F.datediff("last_day", "first_day") + 1).cast("bigint").alias("calendar_days")
    )


def operating_days_by_month(journal: DataFrame) -> DataFrame:
    """Each activity's operating days split over the fiscal months they fall in.

    A chain counts the dates from its first start to its last end, or takes
    off those between if it ends before it starts.  Since a row starts on the
    date its predecessor ends, this is the same as one day at each chain's
    start plus the dates after each row's start up to its end.  Every row
    therefore opens a run of days at its start and closes one at its end.  Runs
    are netted per activity and month, so no chain is ever put together.

    Returns ``activity_id``, ``geounit`` (the activity's first),
    ``fiscal_month`` and ``operating_days``, without months that sum to 0.
    """
    chained = chained_days(day_bucket_summaries(journal))
    turns = F.array(
        F.struct(F.to_date("start_ts").alias("day"), F.lit(1).alias("runs")),
        F.struct(F.to_date("end_ts").alias("day"), F.lit(-1).alias("runs")),
    )
    month = fiscal_month("day")
    turned = usable_journal_rows(journal).select("activity_id", F.inline(turns)).select(
        "activity_id", month.alias("fiscal_month"), "runs", (F.col("runs") * F.datediff(_last_day(month), "day")).alias("days")
    )
    starts = chained.select(
        "activity_id", fiscal_month("sd").alias("fiscal_month"), F.lit(0).alias("runs"), F.col("chains").alias("days")
    )
    months = turned.unionByName(starts).groupBy("activity_id", "fiscal_month").agg(
        F.sum("runs").alias("runs"), F.sum("days").alias("days")
    )
    order = Window.partitionBy("activity_id").orderBy("fiscal_month")
    running = months.withColumn("open", F.sum("runs").over(order)).withColumn("next", F.lead("fiscal_month").over(order))
    counted = F.struct("fiscal_month", (F.col("days") + (F.col("open") - F.col("runs")) * _length("fiscal_month")).alias("operating_days"))
    after = F.add_months("fiscal_month", 1)
    between = F.transform(
        F.sequence(after, F.add_months("next", -1), F.expr("interval 1 month")),
        lambda m: F.struct(m.alias("fiscal_month"), (F.col("open") * _length(m)).alias("operating_days")),
    )
    # Runs that stay open fill the months up to the next turn.
    rows = F.when((F.col("open") != 0) & (F.col("next") > after), F.concat(F.array(counted), between)).otherwise(F.array(counted))
    days = running.select("activity_id", F.inline(rows)).where("operating_days != 0")
    geounits = chained.groupBy("activity_id").agg(F.min_by("first_geounit", "sd").alias("geounit"))
    return days.join(geounits, "activity_id").select("activity_id", "geounit", "fiscal_month", "operating_days")


def _last_day(month) -> Column:
    """The last date of a fiscal month."""
    return F.date_add(month, FISCAL_CUTOFF_DAY - 1)


def _length(month) -> Column:
    """The number of dates in a fiscal month."""
    return F.datediff(_last_day(month), _last_day(F.add_months(month, -1)))
