"""Dropping lines that repeat across documents, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrev.llm.common import SPACES, lower_ascii, read_documents, spread_join
from fieldrev.session import staged
from fieldrev.operators.skew import hot_keys


def _key_chars(line: Column) -> Column:
    return F.char_length(F.btrim(line, F.lit(SPACES)))


def _key_hash(line: Column) -> Column:
    return F.unhex(F.md5(lower_ascii(F.btrim(line, F.lit(SPACES)))))


def dedup_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Split texts into lines and mark off those that many documents share.

    A line is compared stripped of white space at both ends and with A-Z
    lower-cased.  Where such a key has at least ``min_chars`` code points and
    occurs in at least ``min_docs`` documents, it stays only in the largest
    ``doc_id`` that has it.  Returns ``docs`` with ``lines`` (all lines) and
    ``kept_lines`` (the remaining ones, in order) added or replaced.

    A null or empty text is one empty line.  Rows that repeat a ``doc_id``
    count as one document and lose the same lines.  Rows without a
    ``doc_id`` don't count as documents and stay whole.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    version = "_".join(["version", *docs.columns])  # longer than any other column's name, so it clashes with none
    lines = docs.withColumns({"lines": F.split(body, "\n"), version: F.xxhash64(body)})
    named = lines.where(F.col(doc_id).isNotNull())
    # One row per document and distinct key; short keys never leave the scan.
    common = (
        named.select(
            F.col(doc_id).alias("holder"),
            F.explode(
                F.array_distinct(F.transform(F.filter("lines", lambda x: _key_chars(x) >= min_chars), _key_hash))
            ).alias("line_hash"),
        )
        .groupBy("line_hash")
        .agg(F.countDistinct("holder").alias("n_docs"), F.max("holder").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
    )
    common = staged(common, "common-lines")  # read three times below
    key = lambda x, i: F.struct(F.when(_key_chars(x) >= min_chars, _key_hash(x)).alias("line_hash"), i.alias("place"))
    held = named.select(
        F.col(doc_id).alias("holder"),
        F.col(version).alias("held_version"),
        F.inline(F.filter(F.transform("lines", key), lambda x: x["line_hash"].isNotNull())),
    )
    drops = (
        spread_join(held, common, "line_hash", hot_keys(common, "line_hash", "n_docs"), "holder")
        .where(F.col("holder") != F.col("keeper"))
        .groupBy("holder", "held_version")
        .agg(F.collect_set("place").alias("places"))
    )
    joined = lines.join(drops, (lines[doc_id] == drops["holder"]) & (lines[version] == drops["held_version"]), "left")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines["lines"]) - 1), drops["places"])
    kept = F.when(drops["places"].isNull(), lines["lines"]).otherwise(F.transform(left, lambda i: F.get(lines["lines"], i)))
    others = [lines[c] for c in docs.columns if c not in ("lines", "kept_lines")]
    return joined.select(*others, lines["lines"], kept.alias("kept_lines"))


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before, lines dropped and the digest of what remains, for every document."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return dedup_lines(docs).select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept_lines")).cast("long").alias("n_dropped"),
        F.sha2(F.array_join("kept_lines", "\n"), 256).alias("kept_sha256"),
    )
