"""Boosted regression trees for several models at a time.

Features lie in few bins.  The rows of a small model fit one task, so one job
grows many such models side by side, each to its last tree.  Those of a larger
model stay where they lie, and each level of a tree takes one job: tasks send
sums per node and bin, and the driver picks the splits.  Large models that are
grown together share these jobs, so their number depends on the longest model
alone and not on how many there are.
"""

from __future__ import annotations

import json
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext, keyword_only
from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasMaxIter, HasPredictionCol, HasSeed, HasStepSize
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 32
# Each task tells where its values lie by this many quantiles of every feature.
_LOCAL_QUANTILES = 512
_LARGEST = float(np.finfo(np.float64).max)
# Small inputs use several tasks; large ones have few enough for their sums to fit the driver.
_SMALL_PARTITION, _LARGE_PARTITION, _FEW_PARTITIONS = 50_000, 1_000_000, 16
# Up to so many rows, a model grows within one task: a round then takes about as long as the jobs for the levels of a tree.
_ONE_TASK = 5_000_000
# Rows that are summed at a time; their arrays fit into a core's cache.
_SLICE = 1 << 14


@dataclass(frozen=True)
class BoostSettings:
    """Tree budget, learning rate, depth, row subsample, patience and seed."""

    max_trees: int = 1000
    learning_rate: float = 0.1
    max_depth: int = 5
    subsample: float = 1.0
    patience: int | None = None
    seed: int = 42


@dataclass
class Tree:
    """A complete binary tree in heap order; a row goes right if its feature lies above the cut."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray


@dataclass
class Rows:
    """One group's rows in one partition: binned features, label and each model's prediction so far."""

    place: tuple[int, int]
    bins: np.ndarray
    label: np.ndarray
    valid: np.ndarray
    predicted: dict[int, np.ndarray] = field(default_factory=dict)
    # What each model's next tree learns from, kept for all its levels.
    taken: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = field(default_factory=dict)


@dataclass
class Matrix:
    """Training rows of one or more groups, the bin limits of each group's features, and each group's number of rows to fit."""

    blocks: RDD
    limits: list[list[np.ndarray]]
    sizes: list[int]

    def unpersist(self) -> None:
        self.blocks.unpersist()


@dataclass
class Growing:
    """A model on its way: its trees, their gains and the errors after each round."""

    group: int
    settings: BoostSettings
    trees: list[Tree] = field(default_factory=list)
    gains: list[np.ndarray] = field(default_factory=list)
    fit_rmse: list[float] = field(default_factory=list)
    valid_rmse: list[float] = field(default_factory=list)

    def weight(self, place: int) -> float:
        return self.settings.learning_rate if place else 1.0


def _finite(values: np.ndarray) -> np.ndarray:
    """Missing values count as the smallest."""
    return np.nan_to_num(values.astype(np.float64), nan=-_LARGEST, posinf=_LARGEST, neginf=-_LARGEST)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All rows of a partition as arrays: features, label, group and whether they only validate."""
    batches = list(batches)
    if batches:
        *features, label, group, valid = (c.to_numpy() for c in pa.Table.from_batches(batches).columns)
        block = (TaskContext.get().partitionId(), np.stack([_finite(x) for x in features]), label, group, valid)
        yield pa.RecordBatch.from_pydict({"block": pa.array([pickle.dumps(block, protocol=5)], pa.binary())})


def _spread(groups: int, block: tuple) -> list[tuple[int, np.ndarray]]:
    """For each group, its number of fitting rows here and evenly spaced quantiles of their features."""
    _, features, _, group, valid = block
    found = []
    for g in range(groups):
        own = np.sort(features[:, (group == g) & ~valid], axis=1)
        n = own.shape[1]
        found.append((n, own[:, np.linspace(0, n - 1, min(n, _LOCAL_QUANTILES)).round().astype(int)]))
    return found


def _limits(parts: list[tuple[int, np.ndarray]]) -> list[np.ndarray]:
    """Limits that part each feature's values into at most ``BINS`` bins of similar size."""
    parts = [(n, values) for n, values in parts if n]
    weights = np.concatenate([np.full(values.shape[1], n / values.shape[1]) for n, values in parts])
    limits = []
    for column in np.concatenate([values for _, values in parts], axis=1):
        distinct, place = np.unique(column, return_inverse=True)
        if len(distinct) > BINS:
            reached = np.cumsum(np.bincount(place, weights))
            wanted = reached[-1] * np.arange(1, BINS) / BINS
            cuts = np.unique(np.minimum(np.searchsorted(reached, wanted), len(distinct) - 2))
        else:
            cuts = np.arange(len(distinct) - 1)
        limits.append(distinct[cuts] / 2 + distinct[cuts + 1] / 2)
    return limits


def _binned(limits: list[list[np.ndarray]], block: tuple) -> dict[int, Rows]:
    partition, features, label, group, valid = block
    found = {}
    for g, cuts in enumerate(limits):
        own = group == g
        bins = np.stack([np.searchsorted(c, x[own]).astype(np.uint8) for c, x in zip(cuts, features)])
        found[g] = Rows((partition, g), bins, label[own], valid[own])
    return found


def training_matrix(parts: list[tuple[DataFrame, DataFrame | None]], columns: list[str], label: str) -> Matrix:
    """The binned rows of each group, given as (rows to fit, rows to validate on or None).

    Row samples depend on a row's place, so rows are dealt and ordered by
    their content alone, whatever the cluster or the order in which they come.
    """
    numbers = [F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate([*columns, label])]
    flagged = [
        rows.select(*numbers, F.lit(g).alias("_group"), F.lit(valid).alias("_valid"))
        for g, pair in enumerate(parts) for valid, rows in enumerate(pair) if rows is not None
    ]
    rows = reduce(DataFrame.unionAll, [part.withColumn("_valid", F.col("_valid") == 1) for part in flagged])
    n = rows.count()
    tasks = max(min(-(-n // _SMALL_PARTITION), _FEW_PARTITIONS), -(-n // _LARGE_PARTITION), 1)
    content = F.xxhash64(*rows.columns)
    packed = rows.repartition(tasks, content).sortWithinPartitions(content).mapInArrow(_pack, "block binary")
    raw = packed.rdd.map(lambda row: pickle.loads(row["block"])).persist(StorageLevel.MEMORY_AND_DISK)
    spread = raw.map(partial(_spread, len(parts))).collect()
    limits = [_limits([found[g] for found in spread]) for g in range(len(parts))]
    blocks = raw.map(partial(_binned, limits)).persist(StorageLevel.MEMORY_AND_DISK)
    blocks.count()
    raw.unpersist()
    return Matrix(blocks, limits, [sum(found[g][0] for found in spread) for g in range(len(parts))])


def _nodes(values: np.ndarray, tree: Tree, levels: int) -> np.ndarray:
    """Each row's node after so many levels, counted from the left.

    Whole columns are compared for one node after the other, which is much
    faster than looking up each row's own feature and cut.
    """
    node = np.zeros(values.shape[1], np.min_scalar_type(2**levels - 1))
    cuts = tree.cut.astype(values.dtype)
    for level in range(levels):
        right = np.zeros(len(node), bool)
        for k in range(2**level):
            at = 2**level - 1 + k
            right |= (node == k) & (values[tree.feature[at]] > cuts[at])
        node += node
        node += right
    return node


def _add_trees(added: dict[int, tuple[int, float, Tree]], block: dict[int, Rows]) -> dict[int, Rows]:
    """The block with each model's newest tree in its predictions; finished models drop out."""
    for g, rows in block.items():
        rows.predicted = {
            m: rows.predicted.get(m, 0.0) + weight * tree.value[_nodes(rows.bins, tree, len(tree.value).bit_length() - 1)]
            for m, (group, weight, tree) in added.items() if group == g
        }
        rows.taken = {}
    return block


def _taken(rows: Rows, settings: BoostSettings, done: int, rest: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places, bins and ``rest`` of the rows that the next tree learns from, slice by slice."""
    taken = ~rows.valid
    if settings.subsample < 1:
        taken &= np.random.default_rng([settings.seed, done, *rows.place]).random(len(taken)) < settings.subsample
    slices = []
    for first in range(0, len(taken), _SLICE):
        own = first + np.flatnonzero(taken[first : first + _SLICE])
        slices.append((own, rows.bins.take(own, axis=1), rest[own]))
    return slices


def _sums(level: int, growing: dict[int, tuple[int, BoostSettings, int, Tree]], block: dict[int, Rows]) -> dict[int, tuple]:
    """Count and sum of what is left to explain, per feature, node and bin; at the root the errors so far, too."""
    found = {}
    for m, (group, settings, done, tree) in growing.items():
        rows = block[group]
        errors = None
        if level == 0 or m not in rows.taken:
            rest = rows.label - rows.predicted[m] if done else rows.label
            if level == 0:
                squares = rest * rest
                errors = np.array([squares[~rows.valid].sum(), (~rows.valid).sum(), squares[rows.valid].sum(), rows.valid.sum()])
            # The gradient of the squared error is twice the rest.
            rows.taken[m] = _taken(rows, settings, done, 2 * rest if done else rest)
        size = 2**level * BINS
        sums = np.zeros((2, len(rows.bins), size))
        start = _nodes(rows.bins, tree, level) * np.min_scalar_type(size).type(BINS)
        for own, bins, left in rows.taken[m]:
            first = start.take(own)
            for f, binned in enumerate(bins):
                at = (first + binned).astype(np.intp)
                sums[0, f] += np.bincount(at, minlength=size)
                sums[1, f] += np.bincount(at, left, minlength=size)
        found[m] = (sums, errors)
    return found


def _split(tree: Tree, level: int, sums: np.ndarray, gains: np.ndarray) -> None:
    """Give each node of a level the split that explains most, and its two sides their means."""
    features = sums.shape[1]
    n, total = np.cumsum(sums.reshape(2, features, -1, BINS), axis=3).transpose(0, 2, 1, 3)
    n_right, total_right = n[..., -1:] - n, total[..., -1:] - total
    left, right = total / np.maximum(n, 1), total_right / np.maximum(n_right, 1)
    gain = ((left - right) ** 2 * n * n_right / np.maximum(n[..., -1:], 1)).reshape(len(n), -1)
    best = gain.argmax(axis=1)
    for node, place in enumerate(best):
        f, cut = divmod(int(place), BINS)
        at = 2**level - 1 + node
        if gain[node, place] > 0:
            tree.feature[at], tree.cut[at] = f, cut
            gains[f] += gain[node, place]
        else:
            f, cut = 0, BINS - 1
        if 2 ** (level + 1) == len(tree.value):
            tree.value[2 * node : 2 * node + 2] = left[node, f, cut], right[node, f, cut]


def stopping_point(valid_curve: list[float], patience: int | None, limit: int) -> tuple[int, int]:
    """(best_round, last_round) of a validation curve under a patience rule.

    The curve is walked from its start.  Training stops once ``patience``
    rounds pass without a new best, even if a later round would be better,
    or at the tree limit.  If the curve is too short to tell, ``last_round``
    lies beyond its end.
    """
    best = 0
    for i, error in enumerate(valid_curve):
        if patience is not None and i > best + patience:
            break
        if error < valid_curve[best]:
            best = i
    last = limit - 1 if patience is None else min(best + patience, limit - 1)
    return best, last


def _finished(model: Growing) -> bool:
    limit, patience = model.settings.max_trees, model.settings.patience
    return stopping_point(model.valid_rmse, patience, limit)[1] < len(model.valid_rmse)


def _grow(models: list[Growing], features: int, summed: Callable, add: Callable) -> None:
    """Add trees to all ``models`` until the patience or the tree limit of each is used up.

    ``summed`` gets the sums of a level from every block of rows, and ``add``
    takes finished trees into the predictions.
    """
    active = dict(enumerate(models))
    while active:
        new = {}
        for m, model in active.items():
            inner = 2**model.settings.max_depth - 1
            new[m] = Tree(np.zeros(inner, np.int64), np.full(inner, BINS, np.int64), np.zeros(inner + 1))
            model.gains.append(np.zeros(features))
        level = 0
        while deeper := {m: model for m, model in active.items() if level < model.settings.max_depth}:
            sent = {m: (model.group, model.settings, len(model.trees), new[m]) for m, model in deeper.items()}
            found = summed(partial(_sums, level, sent))
            for m, model in deeper.items():
                if level == 0 and model.trees:
                    fit, n_fit, valid, n_valid = sum(part[m][1] for part in found)
                    model.fit_rmse.append(float(np.sqrt(fit / n_fit)))
                    model.valid_rmse.append(float(np.sqrt(valid / n_valid)) if n_valid else model.fit_rmse[-1])
                    if _finished(model):
                        del active[m]
                        continue
                _split(new[m], level, sum(part[m][0] for part in found), model.gains[-1])
            level += 1
        added = {m: (model.group, model.weight(len(model.trees)), new[m]) for m, model in active.items()}
        for m, model in active.items():
            model.trees.append(new[m])
        if active:
            add(partial(_add_trees, added))


def _grow_in_task(models: list[Growing], features: int, found: tuple[int, Iterator[Rows]]) -> tuple[int, Growing]:
    """One of ``models``, grown on all its rows."""
    m, rows = found
    model = models[m]
    blocks = [{model.group: part} for part in sorted(rows, key=lambda part: part.place)]
    # Adding a tree changes the blocks themselves.
    _grow([model], features, lambda sums: list(map(sums, blocks)), lambda add: list(map(add, blocks)))
    return m, model


def _grow_in_place(models: list[Growing], features: int, blocks: RDD) -> None:
    """Grow ``models`` with a job for each level, on rows that stay where they are."""
    newest, stale = blocks, None

    def summed(sums: Callable) -> list[dict]:
        nonlocal stale
        found = newest.map(sums).collect()
        if stale is not None:
            stale.unpersist()
            stale = None
        return found

    def add(trees: Callable) -> None:
        nonlocal newest, stale
        stale = newest if newest is not blocks else None
        newest = newest.map(trees).persist(StorageLevel.MEMORY_AND_DISK)
        # Without this each round would carry the plans of all earlier ones.
        newest.localCheckpoint()

    _grow(models, features, summed, add)
    if newest is not blocks:
        newest.unpersist()


def grow(matrix: Matrix, models: list[Growing]) -> list[Growing]:
    """``models`` with trees added until the patience or the tree limit of each is used up."""
    features = len(matrix.limits[0])
    small = [m for m, model in enumerate(models) if matrix.sizes[model.group] <= _ONE_TASK]
    large = [model for m, model in enumerate(models) if m not in small]
    grown = {}
    if small:
        rows = matrix.blocks.flatMap(lambda block: [(m, block[models[m].group]) for m in small])
        grown = dict(rows.groupByKey(len(models)).map(partial(_grow_in_task, models, features)).collect())
    if large:
        _grow_in_place(large, features, matrix.blocks)
    return [grown.get(m, model) for m, model in enumerate(models)]


class BoostedTrees(
    Model, HasInputCols, HasLabelCol, HasPredictionCol, HasMaxIter, HasStepSize, HasSeed, DefaultParamsWritable, DefaultParamsReadable
):
    """Fitted trees that score rows by their numeric columns."""

    maxDepth = Param(Params._dummy(), "maxDepth", "levels of each tree", TypeConverters.toInt)
    subsamplingRate = Param(Params._dummy(), "subsamplingRate", "share of rows that each tree sees", TypeConverters.toFloat)
    trees = Param(Params._dummy(), "trees", "features, cuts and weighted values of each tree, as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(
        self, *, inputCols=None, labelCol=None, maxIter=None, stepSize=None, seed=None, maxDepth=None, subsamplingRate=None, trees=None
    ):
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def getNumTrees(self) -> int:
        """How many trees there are, named as in MLlib's own models."""
        return self.getMaxIter()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = [Tree(*map(np.array, tree)) for tree in json.loads(self.getOrDefault(self.trees))]

        def score(*columns: pd.Series) -> pd.Series:
            values = np.stack([_finite(column.to_numpy()) for column in columns])
            return pd.Series(sum(tree.value[_nodes(values, tree, len(tree.value).bit_length() - 1)] for tree in trees))

        columns = [F.col(f"`{c}`").cast("double") for c in self.getInputCols()]
        return dataset.withColumn(self.getPredictionCol(), F.pandas_udf(score, "double")(*columns))


def fitted_trees(model: Growing, n: int, limits: list[np.ndarray], columns: list[str], label: str) -> BoostedTrees:
    """The first ``n`` trees of ``model``, with cuts in the units of the features."""
    described = []
    for i, tree in enumerate(model.trees[:n]):
        cuts = [float(limits[f][c]) if c < BINS else _LARGEST for f, c in zip(tree.feature, tree.cut)]
        described.append([tree.feature.tolist(), cuts, (model.weight(i) * tree.value).tolist()])
    s = model.settings
    return BoostedTrees(
        inputCols=columns, labelCol=label, maxIter=n, stepSize=s.learning_rate, seed=s.seed,
        maxDepth=s.max_depth, subsamplingRate=s.subsample, trees=json.dumps(described),
    )
