"""Finding documents that hold benchmark items, also with their parts in another order.

Greedy string tiling covers an item with passages of the document: the
longest passage that both share is marked first, then the longest among
what is still unmarked, down to a least length.  The share of the item
that ends up marked doesn't depend on the order of its parts.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldrev.llm.arrow_text import LOWER, flat_ranges, hash_spans, mix, ngram_hashes, text_blocks, word_spans
from fieldrev.llm.common import read_documents, spread_join
from fieldrev.session import staged
from fieldrev.operators.skew import hot_keys

#: Only letters, digits and bytes beyond ASCII belong to words here; A-Z become a-z.
_PLAIN = LOWER.copy()
_PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 0x20

#: Bits of the filter that keeps the documents' own word runs from being shuffled.
FILTER_BITS = 24


def _token_batches(seed_words: int, seed_filter) -> callable:
    """A function for mapInArrow: ids and texts in, ids, word hashes and seeds out.

    With a filter, only seeds that it may hold are returned, each once, and
    only rows that have some.
    """

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1)):
                data = _PLAIN[data]
                starts, ends, words = word_spans(data, offsets)
                hashes = hash_spans(data, starts, ends)
                runs = ngram_hashes(hashes, seed_words)
                places = np.arange(len(runs))
                if seed_filter is not None:
                    bits = runs >> np.uint64(64 - FILTER_BITS)
                    places = np.flatnonzero(seed_filter.value[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1))
                bounds = np.searchsorted(places, words)
                rows = []
                for i in range(len(offsets) - 1) if seed_filter is None else np.flatnonzero(np.diff(bounds)):
                    own = places[bounds[i] : bounds[i + 1]]
                    own = own[own <= words[i + 1] - seed_words]  # a run may not reach into the next text
                    if len(own):
                        seeds = runs[own] if seed_filter is None else np.unique(runs[own])
                        rows.append((i, hashes[words[i] : words[i + 1]].view(np.int64), seeds.view(np.int64)))
                for i in np.flatnonzero((np.diff(words) > 0) & (np.diff(words) < seed_words)):
                    # A shorter text has one seed, all its words, which only a text of the same words shares.
                    own = hashes[words[i] : words[i + 1]]
                    rows.append((i, own.view(np.int64), mix(ngram_hashes(own, len(own)) + np.uint64(len(own))).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array([first + r[0] for r in rows], pa.int64())),
                        pa.array([r[1] for r in rows], pa.list_(pa.int64())),
                        pa.array([r[2] for r in rows], pa.list_(pa.int64())),
                    ],
                    ["id", "words", "seeds"],
                )

    return tokens


def _codes(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The place of each value in the sorted ``known`` ones, or -1."""
    places = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[places] == values, places, -1)


def _match_ends(a: np.ndarray, b: np.ndarray, beside_a: np.ndarray, beside_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ``(i, j)`` with ``a[i] == b[j]`` and different words beside them."""
    width = int(max(beside_a.max(), beside_b.max())) + 1
    order = np.argsort(a * width + beside_a, kind="stable")
    keys = (a * width + beside_a)[order]
    find = lambda wanted, side="left": np.searchsorted(keys, wanted, side)
    same = b * width + beside_b
    # Equal runs of the item lie next to each other; those with the same word beside them are left out.
    starts = np.concatenate([find(b * width), find(same, "right")])
    counts = np.concatenate([find(same), find((b + 1) * width)]) - starts
    i, j = order[flat_ranges(starts, counts)], np.repeat(np.tile(np.arange(len(b)), 2), counts)
    return i, j


def longest_matches(item: np.ndarray, doc: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """``(-words, place in item, place in doc)`` of all passages of at least ``least`` words that can't be extended.

    Only their first and last places are listed, so long runs of equal words
    cost no more than their number of passages.
    """
    grams, a = np.unique(ngram_hashes(item, least), return_inverse=True)
    if not len(grams):
        return []
    b = _codes(grams, ngram_hashes(doc, least))
    there = np.flatnonzero(b >= 0)
    if not len(there):
        return []
    # Words beside a run: 0 past the item's ends, 1 past the document's or unknown to the item.
    known = np.unique(item)
    item_words = np.concatenate([[0], _codes(known, item) + 2, [0]])
    doc_words = np.concatenate([[1], _codes(known, doc) + 2, [1]])
    ends = []
    for step in (0, least + 1):
        i, j = _match_ends(a, b[there], item_words[step : step + len(a)], doc_words[there + step])
        by = np.lexsort((i, there[j] - i))
        ends.append((i[by], there[j[by]]))
    # On each diagonal first and last places take turns.
    (first, place), (last, _) = ends
    return list(zip((first - last - least).tolist(), first.tolist(), place.tolist()))


def tile(item: np.ndarray, doc: np.ndarray, least: int) -> int:
    """How many words of ``item`` greedy string tiling covers with passages of at least ``least`` words of ``doc``."""
    matches = longest_matches(item, doc, least)
    heapq.heapify(matches)
    used_item, used_doc = np.zeros(len(item), bool), np.zeros(len(doc), bool)
    free = len(item)  # the longest run of words in the item that is still open
    while matches and free >= least:
        n, i, j = heapq.heappop(matches)
        taken = np.flatnonzero(used_item[i : i - n] | used_doc[j : j - n])
        if not len(taken):
            used_item[i : i - n] = used_doc[j : j - n] = True
            free = np.diff(np.flatnonzero(np.concatenate([[True], used_item, [True]]))).max() - 1
            continue
        edges = np.concatenate([[-1], taken, [-n]])
        sizes = np.diff(edges) - 1
        for k in np.flatnonzero(sizes >= least):
            start = int(edges[k]) + 1
            heapq.heappush(matches, (-int(sizes[k]), i + start, j + start))
    return int(used_item.sum())


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, least_words: int = 5, coverage: float = 0.6,
    doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """``(doc_id, item_id, covered_words, item_words, coverage)`` for items covered to at least ``coverage``.

    Words are runs of letters and digits, A-Z lower-cased.  Documents and
    items meet on shared runs of ``least_words`` words; a filter of fixed
    size drops nearly all other runs before the shuffle, however many items
    there are.  An item of fewer words matches only a document that has the
    same words and no others.  Null and empty texts never match.  Rows
    without an id are left out.
    """
    spark, shape = docs.sparkSession, "id long, words array<long>, seeds array<long>"
    pick = lambda df, i, t: df.where(F.col(i).isNotNull()).select(F.col(i).cast("long"), F.col(t).cast("string"))
    items = staged(pick(benchmark, item_id, item_text).mapInArrow(_token_batches(least_words, None), shape), "items")
    bit = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    cells = (
        items.select(F.explode("seeds").alias("seed"))
        .groupBy(F.shiftright(bit, 6).alias("cell"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed, {64 - FILTER_BITS}) & 63 as int))")).alias("bits"))
    )
    seed_filter = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    for cell, bits in cells.collect():  # no more rows than the filter has cells
        seed_filter[cell] = bits & (1 << 64) - 1
    shared = spark.sparkContext.broadcast(seed_filter)
    hits = staged(pick(docs, doc_id, text).mapInArrow(_token_batches(least_words, shared), shape), "hits")
    found = hits.select(F.col("id").alias("doc_id"), F.explode("seeds").alias("seed"))
    n_docs = found.groupBy("seed").agg(F.count(F.lit(1)).alias("n_docs"))
    # Enough coverage takes a shared seed for every ``least_words`` words, so an item
    # may leave out one place fewer than that: those whose seeds most documents have.
    spare = F.ceil((F.size("words") * coverage - 1e-6) / least_words) - 1
    seeds = (
        items.select(F.col("id").alias("item_id"), spare.alias("spare"), F.explode("seeds").alias("seed"))
        .groupBy("item_id", "spare", "seed")
        .agg(F.count(F.lit(1)).alias("places"))
        .join(n_docs, "seed")
        .withColumn("so_far", F.sum("places").over(Window.partitionBy("item_id").orderBy(F.desc("n_docs"), "seed")))
        .where(F.col("so_far") > F.col("spare"))
        .select("item_id", "seed")
    )
    pairs = spread_join(found, seeds, "seed", hot_keys(n_docs, "seed", "n_docs"), "doc_id").select("doc_id", "item_id").distinct()
    held = pairs.join(items.select(F.col("id").alias("item_id"), F.col("words").alias("item")), "item_id")
    both = held.join(hits.select(F.col("id").alias("doc_id"), "words"), "doc_id")

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = [[x.values.to_numpy().view(np.uint64) for x in batch.column(k)] for k in (2, 3)]
            covered = [tile(item, doc, min(least_words, len(item))) for item, doc in zip(*arrays)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(covered, pa.int64()), pa.array(map(len, arrays[0]), pa.int64())],
                ["doc_id", "item_id", "covered_words", "item_words"],
            )

    tiled = both.select("doc_id", "item_id", "item", "words").mapInArrow(
        cover, "doc_id long, item_id long, covered_words long, item_words long"
    )
    share = F.col("covered_words") / F.col("item_words")
    return tiled.withColumn("coverage", share).where(F.col("coverage") >= coverage).distinct()


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item that they cover."""
    return find_contamination(read_documents(spark, data_dir), read_documents(spark, data_dir, "benchmark"))
