"""Category encodings: dense code-point ranks and training-only target means."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldrev.operators.skew import hot_keys, split_lookup_join
from fieldrev.session import checkpoint_dir

# Dictionaries up to this many entries are broadcast; larger ones are
# shuffle-joined with their heavy values split off.
BROADCAST_DICTIONARY_LIMIT = 1_000_000
# The same for tables of target means, whose entries are larger.
BROADCAST_MEANS_LIMIT = 200_000


def rank_dictionary(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value, code): each value's 0-based rank in its column.

    Values are sorted by code point (Spark compares strings as UTF-8 bytes,
    which orders them by code point).  The ranks come from one distributed
    sort: each sorted partition numbers its rows, and partition offsets are
    added from the (small) per-partition counts, the way ``zipWithIndex``
    numbers an RDD.  No task holds a whole column.
    """
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
        ).alias("kv")
    ).select("kv.column_name", "kv.value").distinct()
    ordered = pairs.orderBy("column_name", "value").withColumn("_pid", F.spark_partition_id()).withColumn(
        "_id", F.monotonically_increasing_id()
    )
    # monotonically_increasing_id is (partition << 33) + position.  The
    # numbered sort is checkpointed to the shared checkpoint folder so that
    # the partition counts and the ranks read the very same partitions.
    ordered = ordered.withColumn("_pos", F.col("_id") - F.shiftleft(F.col("_pid").cast("long"), 33))
    checkpoint_dir(df.sparkSession, local_fallback=True)
    ordered = ordered.checkpoint(eager=True)
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("c")).collect()
    offsets, run = {}, 0
    for row in sorted(sizes, key=lambda r: r["_pid"]):
        offsets[row["_pid"]] = run
        run += row["c"]
    offset_col = F.element_at(F.create_map(*[x for k, v in offsets.items() for x in (F.lit(k), F.lit(v))]), F.col("_pid")) if offsets else F.lit(0)
    ranked = ordered.withColumn("_g", F.col("_pos") + offset_col)
    first = ranked.groupBy("column_name").agg(F.min("_g").alias("_first"))
    return ranked.join(F.broadcast(first), "column_name").select(
        "column_name", "value", (F.col("_g") - F.col("_first")).cast("int").alias("code")
    )


def label_encode(df: DataFrame, cols: list[str], fill: str = "Unknown") -> DataFrame:
    """Replace each listed string column by its dense code-point rank.

    Nulls become ``fill`` first.  Small dictionaries are broadcast; a large
    one is shuffle-joined with its heavy values routed through a broadcast.
    """
    filled = df.na.fill(fill, cols)
    dictionary = rank_dictionary(filled, cols)
    sizes = {r["column_name"]: r["n"] for r in dictionary.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    out = filled
    for c in cols:
        codes = dictionary.where(F.col("column_name") == F.lit(c)).select(F.col("value").alias(c), F.col("code").alias(f"_{c}"))
        if sizes.get(c, 0) <= BROADCAST_DICTIONARY_LIMIT:
            out = out.join(F.broadcast(codes), c, "left")
        else:
            counts = filled.groupBy(c).agg(F.count(F.lit(1)).alias("n"))
            out = split_lookup_join(out, codes, c, hot_keys(counts, c, "n"))
        out = out.withColumn(c, F.col(f"_{c}")).drop(f"_{c}")
    return out


@dataclass
class TargetEncoding:
    """Mean target of each category value, learnt from training rows.

    ``values`` has one row per column and value with the sum and count of the
    target, in total and by fold; ``means`` has the same over all values.
    Both stay distributed tables, however many values there are.
    """

    values: DataFrame
    means: DataFrame
    categories: list[str]
    row_key: list[str]
    within: list[str] = field(default_factory=list)
    folds: int = 5
    smoothing: float = 10.0

    def encode(self, rows: DataFrame, learnt_from: Column | None = None) -> DataFrame:
        """Add ``<category>_encoded`` for every category.

        A value's mean is drawn towards the overall mean by ``smoothing``
        imagined rows; unseen and missing values get the overall mean.  Rows
        marked by ``learnt_from`` took part in the means, so they get those of
        the other folds and never see their own target.
        """
        learnt_from = F.lit(False) if learnt_from is None else learnt_from
        out = rows.withColumn("_fold", F.when(learnt_from, _fold(self.row_key, self.folds)))
        out = _same_group(out, self.means.withColumnsRenamed({"total": "_all", "by_fold": "_all_by_fold"}), self.within)
        sums, n = _other_folds("_all", "_all_by_fold")
        out = out.withColumn("_mean", F.coalesce(F.try_divide(sums, n), F.lit(0.0))).drop("_all", "_all_by_fold")
        sizes = {row["column_name"]: row["count"] for row in self.values.groupBy("column_name").count().collect()}
        for c in self.categories:
            own = self.values.where(F.col("column_name") == c).drop("column_name").withColumnRenamed("value", c)
            # Rows stay where they are unless a column has very many values.
            own = F.broadcast(own) if sizes.get(c, 0) <= BROADCAST_MEANS_LIMIT else own
            out = out.join(own, [*self.within, c], "left")
            sums, n = _other_folds("total", "by_fold")
            value = F.try_divide(sums + F.col("_mean") * self.smoothing, n + self.smoothing)
            # Rounding takes away what depends on the order in which a mean was summed.
            out = out.withColumn(f"{c}_encoded", F.round(F.coalesce(value, "_mean"), 6)).drop("total", "by_fold")
        return out.select(*rows.columns, *[f"{c}_encoded" for c in self.categories])


def _fold(row_key: list[str], folds: int) -> Column:
    return F.pmod(F.xxhash64(*row_key), F.lit(folds)).cast("int")


def _other_folds(total: str, by_fold: str) -> tuple[Column, Column]:
    """Sum and count of the target without the row's own fold, 0 where nothing is known."""
    own = F.try_element_at(by_fold, "_fold")
    part = lambda name: F.coalesce(F.col(f"{total}.{name}"), F.lit(0)) - F.coalesce(own[name], F.lit(0))
    # Rounded, as the last digits of a sum depend on the order of its rows and would decide later ties.
    return F.round(part("sum"), 6), part("n")


def _same_group(rows: DataFrame, means: DataFrame, within: list[str]) -> DataFrame:
    return rows.join(F.broadcast(means), within or F.lit(True), "left")


def fit_target_encoding(
    train: DataFrame,
    categories: list[str],
    target: str,
    row_key: list[str],
    within: list[str] | None = None,
    folds: int = 5,
    smoothing: float = 10.0,
) -> TargetEncoding:
    """Learn the mean of ``target`` for each value of each category from ``train``.

    ``row_key`` names columns that tell rows apart; a hash of them deals rows
    into ``folds``.  With ``within``, each group has encodings of its own.
    Rows without a target are left out.
    """
    within = within or []
    known = train.where(F.col(target).isNotNull()).withColumn("_fold", _fold(row_key, folds)).withColumn("_y", F.col(target).cast("double"))

    def folded(rows: DataFrame, keys: list[str]) -> DataFrame:
        # One row for each fold first, so that a value on very many rows is summed where they lie.
        parts = rows.groupBy(*keys, "_fold").agg(F.sum("_y").alias("sum"), F.count(F.lit(1)).alias("n"))
        by_fold = F.map_from_entries(F.collect_list(F.struct("_fold", F.struct("sum", "n"))))
        return parts.groupBy(*keys).agg(F.struct(F.sum("sum").alias("sum"), F.sum("n").alias("n")).alias("total"), by_fold.alias("by_fold"))

    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in categories])).alias("pair")
    long = known.select(*within, "_fold", "_y", pairs).select(*within, "_fold", "_y", "pair.*").where("value is not null")
    checkpoint_dir(train.sparkSession, local_fallback=True)
    values = folded(long, [*within, "column_name", "value"]).checkpoint()
    return TargetEncoding(values, folded(known, within).checkpoint(), categories, row_key, within, folds, smoothing)
