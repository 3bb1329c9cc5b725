"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

All vectors are packed into R-trees by sorting and tiling (STR).  Spark cuts
the table into slabs along the first coordinate and each slab into tiles;
a tile's rows are sorted and cut further into leaves.  The box around a
node's rows gives an interval for every coordinate, and these add up to an
interval for any anchor's inner product with the rows inside.  A queue opens
the most promising box first and skips those that lie outside the wanted
scores or strictly below the k-th score found.  Ties are looked into, as they
go to the smaller id.

Scores are inner products of whole numbers, so they are exact.  Anchors visit
the trees in blocks of bounded size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldrev.session import staged

LEAF_ROWS, FANOUT, TILE_ROWS = 256, 8, 8192
#: Leaves are cut along this many coordinates, those with the widest spread.
TILE_COORDINATES = 4
#: Slabs are tasks; larger tables get more tiles in each.
MOST_SLABS = 10_000
#: Anchors that go through the trees together.  Their vectors are broadcast.
BLOCK_ANCHORS = 8192

_TILE = "ids binary, labels binary, vectors binary"
_FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"
_NONE = np.iinfo(np.int64).max


class Anchors(NamedTuple):
    """A block of anchors and the score windows that each one wants filled."""

    ids: np.ndarray  # n
    labels: np.ndarray  # n
    vectors: np.ndarray  # n x coordinates
    low: np.ndarray  # n x windows, inclusive
    high: np.ndarray  # n x windows, inclusive
    positives: np.ndarray  # n x windows: id and score of the positive that set the window
    positive_scores: np.ndarray


class Tree(NamedTuple):
    """Rows in leaf order, and the boxes of all nodes, level by level from the leaves to the root."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lows: np.ndarray  # nodes x coordinates
    highs: np.ndarray
    levels: list[int]  # first node of each level, with the number of nodes at the end


def tiling_order(vectors: np.ndarray, coordinates: list[int]) -> np.ndarray:
    """Row order in which every ``LEAF_ROWS`` rows lie close together."""
    leaves = -(-len(vectors) // LEAF_ROWS)
    if leaves <= 1 or not coordinates:
        return np.arange(len(vectors))
    order = np.argsort(vectors[:, coordinates[0]], kind="stable")
    slabs = int(np.ceil(leaves ** (1 / len(coordinates))))
    rows = -(-leaves // slabs) * LEAF_ROWS
    parts = [order[at : at + rows] for at in range(0, len(order), rows)]
    return np.concatenate([part[tiling_order(vectors[part], coordinates[1:])] for part in parts])


def build_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Tree:
    """Put boxes around leaves, around groups of leaves, and so on up to one root."""
    lows = [np.minimum.reduceat(vectors, np.arange(0, len(vectors), LEAF_ROWS))]
    highs = [np.maximum.reduceat(vectors, np.arange(0, len(vectors), LEAF_ROWS))]
    while len(lows[-1]) > 1:
        at = np.arange(0, len(lows[-1]), FANOUT)
        lows.append(np.minimum.reduceat(lows[-1], at))
        highs.append(np.maximum.reduceat(highs[-1], at))
    levels = [0, *np.cumsum([len(level) for level in lows]).tolist()]
    return Tree(ids, labels, vectors, np.concatenate(lows), np.concatenate(highs), levels)


class Search:
    """The best ``k`` rows found so far in every window of every anchor."""

    def __init__(self, anchors: Anchors, k: int, same_label: bool):
        self.anchors, self.k, self.same_label = anchors, k, same_label
        self.scores = np.full((*anchors.low.shape, k), -np.inf)
        self.ids = np.full((*anchors.low.shape, k), _NONE)

    def visit(self, tree: Tree) -> None:
        """Look through one tree, best boxes first."""
        a = self.anchors
        if not len(a.ids):
            return
        above, below = np.maximum(a.vectors, 0), np.minimum(a.vectors, 0)
        upper = above @ tree.highs.T + below @ tree.lows.T
        lower = above @ tree.lows.T + below @ tree.highs.T
        queue = [(0.0, len(tree.lows) - 1, len(tree.levels) - 2)]
        while queue:
            _, node, level = heapq.heappop(queue)
            least = np.maximum(a.low, self.scores[..., -1])
            open_ = np.flatnonzero(((upper[:, node, None] >= least) & (lower[:, node, None] <= a.high)).any(axis=1))
            if not len(open_):
                continue
            within = node - tree.levels[level]
            if level == 0:
                self._read_leaf(tree, slice(within * LEAF_ROWS, (within + 1) * LEAF_ROWS), open_)
                continue
            first = tree.levels[level - 1] + within * FANOUT
            for child in range(first, min(first + FANOUT, tree.levels[level])):
                heapq.heappush(queue, (-float(upper[open_, child].max()), child, level - 1))

    def _read_leaf(self, tree: Tree, rows: slice, open_: np.ndarray) -> None:
        a, ids = self.anchors, tree.ids[rows]
        scores = a.vectors[open_] @ tree.vectors[rows].T
        least = np.maximum(a.low[open_], self.scores[open_, :, -1]).min(axis=1)
        fits = (scores >= least[:, None]) & (scores <= a.high[open_].max(axis=1)[:, None])
        fits &= (a.labels[open_][:, None] == tree.labels[rows]) == self.same_label
        which, row = np.nonzero(fits)
        score, anchor, row_id = scores[which, row].astype(np.float64), open_[which], ids[row]
        for window in range(a.low.shape[1]):
            last, last_id = self.scores[anchor, window, -1], self.ids[anchor, window, -1]
            good = (score > last) | ((score == last) & (row_id < last_id))
            good &= (score >= a.low[anchor, window]) & (score <= a.high[anchor, window]) & (row_id != a.ids[anchor])
            if good.any():
                self._merge(window, anchor[good], score[good], row_id[good])

    def _merge(self, window: int, anchor: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> None:
        changed = np.unique(anchor)
        anchor = np.concatenate([anchor, np.repeat(changed, self.k)])
        score = np.concatenate([score, self.scores[changed, window].ravel()])
        row_id = np.concatenate([row_id, self.ids[changed, window].ravel()])
        order = np.lexsort((row_id, -score, anchor))
        starts = np.searchsorted(anchor[order], changed)
        # Each anchor has at least k entries, as its former ones are among them.
        best = order[starts[:, None] + np.arange(self.k)]
        self.scores[changed, window], self.ids[changed, window] = score[best], row_id[best]

    def found(self) -> pa.RecordBatch:
        a = self.anchors
        anchor, window, _ = at = np.nonzero(self.ids != _NONE)
        columns = [
            a.ids[anchor], a.positives[anchor, window], a.positive_scores[anchor, window],
            self.ids[at], self.scores[at].astype(np.int64),
        ]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [c.split()[0] for c in _FOUND.split(", ")])


def _matrix(vectors: pa.Array, size: int, dtype: str) -> np.ndarray:
    """Equally long rows; short vectors are filled up with zeros."""
    out = np.zeros((len(vectors), size), dtype)
    lengths = np.diff(vectors.offsets.to_numpy())
    out[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def pack_tiles(rows: DataFrame, size: int, dtype: str, n_rows: int) -> DataFrame:
    """Cut ``rows`` (id, label, vector) into tiles of at most ``TILE_ROWS`` rows in leaf order."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tile(table: pa.Table) -> pa.RecordBatch:
            vectors = _matrix(table["vector"].combine_chunks(), size, dtype)
            widest = np.argsort(-np.ptp(vectors, axis=0), kind="stable")[:TILE_COORDINATES]
            order = tiling_order(vectors, widest.tolist())
            parts = [table["id"].to_numpy()[order], table["label"].to_numpy()[order], vectors[order]]
            return pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts], ["ids", "labels", "vectors"])

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            while sum(map(len, waiting)) >= TILE_ROWS:
                table = pa.Table.from_batches(waiting)
                yield tile(table.slice(0, TILE_ROWS))
                waiting = table.slice(TILE_ROWS).to_batches()
        if sum(map(len, waiting)):
            yield tile(pa.Table.from_batches(waiting))

    slabs = min(max(-(-n_rows // TILE_ROWS), 1), MOST_SLABS)
    # The id also splits slabs of rows that are equal.
    cut = rows.repartitionByRange(slabs, F.get("vector", F.lit(0)), "id")
    return cut.sortWithinPartitions(F.get("vector", F.lit(1)), "id").mapInArrow(pack, _TILE)


def search_tiles(tiles: DataFrame, anchors: Anchors, k: int, same_label: bool) -> DataFrame:
    """The best ``k`` rows in every window of every anchor, from each task's share of the tiles."""
    shared = tiles.sparkSession.sparkContext.broadcast(anchors)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(shared.value, k, same_label)
        vectors = shared.value.vectors
        for batch in batches:
            for ids, labels, rows in zip(*[column.to_pylist() for column in batch.columns]):
                matrix = np.frombuffer(rows, vectors.dtype).reshape(-1, vectors.shape[1])
                search.visit(build_tree(np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64), matrix))
        yield search.found()

    return tiles.mapInArrow(look, _FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    """Merge what the tasks found: the first ``k`` by score, then id, with their ``rank``."""
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    scale: int = 256,
    n_positives: int = 5,
    n_negatives: int = 3,
    lowest: int = 50,
    highest: int = 95,
    row_id: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
) -> DataFrame:
    """Mine negatives for every positive of every anchor.

    Components are scaled and rounded down to whole numbers; scores are inner
    products of these.  An anchor's positives are the ``n_positives`` other
    rows of its label with the highest scores.  For each, the result has the
    first ``n_negatives`` rows of other labels that score between ``lowest``
    and ``highest`` percent of the positive: ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    Equal scores are ordered by id.

    Rows without an id, label or vector take no part, nor do those with a
    null or non-finite component.  Short vectors are filled up with zeros.  A
    row that repeats an id can be found each time, but never by that id.
    Numbers so large that sums would be rounded raise a ``ValueError``.
    """
    rows = (
        vectors.select(
            F.col(row_id).cast("long").alias("id"),
            F.col(label).cast("long").alias("label"),
            F.col(vector).cast("array<double>").alias("vector"),
            is_anchor.alias("anchor"),
        )
        .dropna(subset=["id", "label", "vector"])
        .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
        .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    )
    facts = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("anchor").alias("anchors"),
        F.max(F.size("vector")).alias("size"),
        F.max(F.array_max(F.transform("vector", F.abs))).alias("largest"),
    ).first()
    size = max(facts["size"] or 0, 1)
    most = size * (facts["largest"] or 0.0) ** 2
    if most >= 2**53:
        raise ValueError(f"inner products of up to {most:.3g} can't be exact; choose a lower scale")
    # Up to 2^24 single precision holds every whole number.
    dtype, sql_type = ("float32", "array<float>") if most < 2**24 else ("float64", "array<double>")
    rows = rows.withColumn("vector", F.col("vector").cast(sql_type))
    tiles = staged(pack_tiles(rows.select("id", "label", "vector"), size, dtype, facts["rows"]), "vector-tiles")
    chosen = rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    chosen = staged(chosen.select("id", "row.*"), "anchors")

    blocks = -(-facts["anchors"] // BLOCK_ANCHORS)
    mined = []
    for block in range(blocks):
        part = chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").toArrow()
        anchors = _wanting_positives(part, size, dtype)
        best = _best(search_tiles(tiles, anchors, n_positives, same_label=True), n_positives)
        positives = best.select("anchor_id", "rank", "found_id", "score").toArrow()
        anchors = _wanting_negatives(anchors, positives, n_positives, lowest, highest)
        best = _best(search_tiles(tiles, anchors, n_negatives, same_label=False), n_negatives)
        mined.append(staged(best, "hard-negatives"))
    found = reduce(DataFrame.unionByName, mined) if mined else vectors.sparkSession.createDataFrame([], f"{_FOUND}, rank int")
    return found.select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("found_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def _wanting_positives(rows: pa.Table, size: int, dtype: str) -> Anchors:
    """Anchors with one window that takes any score."""
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    lists = rows["vector"].combine_chunks()
    vectors = _matrix(lists, size, dtype)
    every = np.full((len(ids), 1), np.inf)
    return Anchors(ids, labels, vectors, -every, every, ids[:, None], np.zeros((len(ids), 1), np.int64))


def _wanting_negatives(anchors: Anchors, positives: pa.Table, n: int, lowest: int, highest: int) -> Anchors:
    """The same anchors with one window for each positive; windows that lack one take nothing."""
    at = np.searchsorted(anchors.ids, positives["anchor_id"].to_numpy()), positives["rank"].to_numpy() - 1
    score = positives["score"].to_numpy()
    low, high = np.full((len(anchors.ids), n), np.inf), np.full((len(anchors.ids), n), -np.inf)
    ids, scores = np.zeros(low.shape, np.int64), np.zeros(low.shape, np.int64)
    low[at], high[at] = -(-score * lowest // 100), score * highest // 100
    ids[at], scores[at] = positives["found_id"].to_numpy(), score
    return anchors._replace(low=low, high=high, positives=ids, positive_scores=scores)
