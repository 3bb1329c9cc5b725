"""SimHash fingerprints and near-duplicate groups by meet-in-the-middle ball hashing.

Two fingerprints within ``2 r`` bits of each other share at least one
variant that lies within ``r`` bits of both.  So each fingerprint emits all
variants in its ball of radius ``r``, and equal variants meet in a shuffle.
A variant can be reached from no more fingerprints than the ball holds, so
no group there grows with the data, however many copies a text has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldrev.llm.common import lower_ascii, read_documents, words_of
from fieldrev.llm.components import connected_components
from fieldrev.session import staged

BITS = 64


def majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per slice of ``hashes``, the bits set in more than half of it; zero for an empty slice.

    Two bits 32 apart are counted at once in the halves of a 64-bit sum.
    """
    sizes = np.diff(offsets)
    out = np.zeros(len(sizes), np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    lanes, low = np.uint64(0x0000000100000001), np.uint64(0xFFFFFFFF)
    half = sizes[full].astype(np.uint64)
    for bit in range(BITS // 2):
        counts = np.add.reduceat((hashes >> np.uint64(bit)) & lanes, offsets[:-1][full])
        out[full] |= ((counts & low) * np.uint64(2) > half).astype(np.uint64) << np.uint64(bit)
        out[full] |= ((counts >> np.uint64(32)) * np.uint64(2) > half).astype(np.uint64) << np.uint64(bit + 32)
    return out


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column(1)
        offsets = np.asarray(column.offsets).astype(np.int64)
        hashes = np.asarray(column.values).view(np.uint64)
        prints = np.zeros(len(column), np.uint64)
        # Blocks of whole documents of about a million hashes bound the temporary arrays.
        cuts = np.flatnonzero(np.diff(offsets[:-1] // (1 << 20), prepend=-1))
        for low, high in zip(cuts, [*cuts[1:], len(column)]):
            part = offsets[low : high + 1]
            prints[low:high] = majority_bits(hashes[part[0] : part[-1]], part - part[0])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])


def simhash_fingerprints(docs: DataFrame, shingle: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)``: 64-bit SimHash over ``shingle``-word shingles, repeats included.

    A text with fewer words is one shingle; one without words, or null, has
    fingerprint zero.
    """
    words = docs.select(F.col(doc_id).cast("long").alias("doc_id"), words_of(lower_ascii(F.col(text))).alias("words"))
    starts = F.when(F.size("words") > 0, F.sequence(F.lit(0), F.greatest(F.size("words") - shingle, F.lit(0))))
    # get() is null past the end and concat_ws skips nulls, which leaves a short text whole.
    hashes = F.transform(
        starts, lambda i: F.xxhash64(F.concat_ws(" ", *[F.get(F.col("words"), i + j) for j in range(shingle)]))
    )
    hashed = words.select("doc_id", F.coalesce(hashes, F.array().cast("array<bigint>")).alias("hashes"))
    return hashed.mapInArrow(_fingerprint_batches, "doc_id long, fingerprint long")


def _ball(radius: int) -> list[int]:
    """All 64-bit masks with at most ``radius`` bits, as signed integers."""
    masks = [reduce(lambda m, b: m | 1 << b, bits, 0) for n in range(radius + 1) for bits in combinations(range(BITS), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that join all distinct fingerprints within ``max_bits`` bits of each other.

    ``max_bits`` must be even.  Fingerprints that meet on a variant are
    chained in order instead of paired up; any two of them lie within
    ``max_bits``, so the chain connects what the pairs would.
    """
    if max_bits % 2:
        raise ValueError("the largest bit distance must be even, as each side covers half of it")
    masks = F.array(*[F.lit(m) for m in _ball(max_bits // 2)])
    variants = fingerprints.select(
        "fingerprint", F.explode(F.transform(masks, lambda m: F.col("fingerprint").bitwiseXOR(m))).alias("variant")
    )
    before = F.lag("fingerprint").over(Window.partitionBy("variant").orderBy("fingerprint"))
    return (
        variants.select(F.col("fingerprint").alias("a"), before.alias("b"))
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 2, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents whose fingerprints differ in ``max_bits`` bits or fewer are
    linked; ``component_id`` is the smallest ``doc_id`` that links reach.
    Copies share a fingerprint, so only distinct fingerprints are compared.
    Rows without a ``doc_id`` link like any other but never name a group; a
    group of such rows alone has a null ``component_id``.
    """
    prints = staged(simhash_fingerprints(docs, shingle, doc_id, text), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct, max_bits), "a", "b").toDF("fingerprint", "root")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(named, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(
    docs: DataFrame, shingle: int = 3, max_bits: int = 2, doc_id: str = "doc_id", text: str = "text", longest: bool = False
) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, the smallest ``doc_id`` stays.

    With ``longest`` the longest text stays instead, of equally long ones the
    largest id.  Of rows that repeat that id, one stays.  Rows without an id
    can't be told apart and all stay.
    """
    groups = near_duplicates(docs, shingle, max_bits, doc_id, text)
    if longest:
        sizes = docs.select(F.col(doc_id).alias("doc_id"), F.char_length(text).alias("size")).groupBy("doc_id").agg(
            F.max("size").alias("size"), F.count("*").alias("copies")
        )
        ranked = groups.join(sizes, "doc_id").groupBy("component_id").agg(F.max(F.struct("size", "doc_id", "copies")).alias("row"))
        first = ranked.select("row.doc_id", "row.copies")
    else:
        first = groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("copies"))
    first = staged(first.withColumnRenamed("doc_id", "first_id"), "representatives")
    rows = lambda some: docs.join(some, docs[doc_id] == some["first_id"], "left_semi")
    return (
        rows(first.where("copies = 1"))
        .unionByName(rows(first.where("copies > 1")).dropDuplicates([doc_id]))
        .unionByName(docs.where(F.col(doc_id).isNull()))
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_documents(spark, data_dir))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
