"""Column builders shared by the text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space that separates words and pads lines: space, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\f\r"


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and nothing else, so the result never depends on a locale."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: Column) -> Column:
    """The words of a text as an array: runs of characters other than white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def read_documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def spread_join(rows: DataFrame, table: DataFrame, key: str, hot: DataFrame, spread_by: str, parts: int = 64) -> DataFrame:
    """Inner join on ``key`` in which no task gets all rows of a hot key.

    ``hot`` holds the few hundred keys at most that have many ``rows``.  Those
    are dealt over ``parts`` tasks by a hash of ``spread_by``, and what
    ``table`` has for them is repeated in each.
    """
    hot = F.broadcast(hot.select(key, F.lit(True).alias("is_hot")))
    part = F.when(F.col("is_hot"), F.pmod(F.xxhash64(spread_by), F.lit(parts))).otherwise(0).cast("int")
    all_parts = F.when(F.col("is_hot"), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    dealt = rows.join(hot, key, "left").withColumn("part", part).drop("is_hot")
    repeated = table.join(hot, key, "left").withColumn("part", F.explode(all_parts)).drop("is_hot")
    return dealt.join(repeated, [key, "part"]).drop("part")
