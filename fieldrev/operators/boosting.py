"""Gradient-boosted regression trees with patience-based early stopping.

Features are numeric columns; categories are target-encoded beforehand, so
high-cardinality columns (rig, account) need no one-hot expansion and never
exceed the tree's bin limit.  Training and scoring are distributed; only
sums per node and bin, errors per round and the trees reach the driver.

Models with the same features are best fitted together, as they then share
the jobs of each round (:mod:`fieldrev.operators.trees`).
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldrev.operators.trees import BoostSettings, Growing, fitted_trees, grow, stopping_point, training_matrix

# Per-geounit revenue forecast.
REVENUE_SETTINGS = BoostSettings(max_trees=383, learning_rate=0.0533, max_depth=5, subsample=0.874, patience=30)
# Per-geounit cell-month forecast: library defaults with seed 42.
CELLMONTH_SETTINGS = BoostSettings(max_trees=1000, patience=50)
# Pilot model of the global feature selection: 50 trees, defaults otherwise.
PILOT_SETTINGS = BoostSettings(max_trees=50)


@dataclass
class Trial:
    """A trial's least validation RMSE within its own tree budget, and its trees with the bin limits they refer to."""

    error: float
    model: Growing
    limits: list[np.ndarray]


@dataclass
class FittedBoost:
    name: str
    model: PipelineModel
    features: list[str]
    settings: BoostSettings
    train_rmse: list[float] = field(default_factory=list)
    valid_rmse: list[float] = field(default_factory=list)
    best_round: int = 0
    last_round: int = 0
    importances: dict[str, float] = field(default_factory=dict)

    @property
    def kept_trees(self) -> int:
        return self.model.stages[-1].getNumTrees


def fit_boosted(
    name: str,
    fit_rows: DataFrame,
    valid_rows: DataFrame | None,
    features: dict[str, str],
    label: str,
    settings: BoostSettings,
    refit_rows: DataFrame | None = None,
    trial: Trial | None = None,
) -> FittedBoost:
    """Fit one model; see :func:`fit_together`.

    A ``trial`` of :func:`search` on the same rows, with the same settings
    and budget, has grown the trees already, so they aren't grown again.
    """
    refit = None if refit_rows is None else [refit_rows]
    grown = None if trial is None else ([trial.model], [trial.limits])
    return fit_together([name], [(fit_rows, valid_rows)], features, label, settings, refit, grown)[0]


def fit_together(
    names: list[str],
    parts: list[tuple[DataFrame, DataFrame | None]],
    features: dict[str, str],
    label: str,
    settings: BoostSettings,
    refit_rows: list[DataFrame] | None = None,
    grown: tuple[list[Growing], list[list[np.ndarray]]] | None = None,
) -> list[FittedBoost]:
    """Fit a model for each of ``parts``: the rows to fit, and those that stop it when a patience is set.

    ``features`` maps each feature to the numeric column that holds it;
    categories are encoded beforehand (:mod:`fieldrev.operators.encoding`).
    Without a patience the full budget is fitted.  With ``refit_rows`` the
    kept models are fitted on those rows, with the numbers of trees found here.
    ``grown`` are the models and bin limits of ``parts``, if known.
    """
    if not names:
        return []
    columns = list(features.values())
    found, limits = grown or _grown(parts, columns, label, [settings] * len(names))
    stops = [stopping_point(model.valid_rmse, settings.patience, settings.max_trees) for model in found]
    kept = [settings.max_trees if settings.patience is None else best + 1 for best, _ in stops]
    final = found
    if refit_rows is not None:
        kept = [best + 1 for best, _ in stops]
        again = [replace(settings, max_trees=n, patience=None) for n in kept]
        final, limits = _grown([(rows, None) for rows in refit_rows], columns, label, again)
    return [
        FittedBoost(
            name=name,
            model=PipelineModel(stages=[fitted_trees(last, n, cuts, columns, label)]),
            features=list(features),
            settings=settings,
            train_rmse=first.fit_rmse,
            valid_rmse=first.valid_rmse,
            best_round=stop[0],
            last_round=stop[1],
            importances=_shares(list(features), sum(last.gains[:n]).tolist()),
        )
        for name, first, last, n, cuts, stop in zip(names, found, final, kept, limits, stops)
    ]


def _grown(parts, columns: list[str], label: str, settings: list[BoostSettings]):
    """One grown model for each of ``parts``, and the bin limits of its features."""
    matrix = training_matrix(parts, columns, label)
    models = [Growing(group, s) for group, s in enumerate(settings)]
    try:
        models = grow(matrix, models)
    finally:
        matrix.unpersist()
    return models, matrix.limits


def _shares(features: list[str], gains: list[float]) -> dict[str, float]:
    total = sum(gains)
    return {f: (100.0 * gain / total if total > 0 else 100.0 / len(features)) for f, gain in zip(features, gains)}


def search(
    fit_rows: DataFrame, valid_rows: DataFrame, features: dict[str, str], label: str, trials: list[BoostSettings], budget: int = 0
) -> list[Trial]:
    """Grow all ``trials`` on the same rows, each until its patience runs out.

    Trees up to ``budget`` are grown even if a trial's own budget is smaller.
    Its error doesn't count them, but the chosen trial can be fitted from them.
    """
    matrix = training_matrix([(fit_rows, valid_rows)], list(features.values()), label)
    models = [Growing(0, replace(s, max_trees=max(s.max_trees, budget))) for s in trials]
    try:
        models = grow(matrix, models)
    finally:
        matrix.unpersist()
    return [Trial(min(model.valid_rmse[: s.max_trees]), model, matrix.limits[0]) for s, model in zip(trials, models)]


def regression_metrics(scored: DataFrame, keys: list[str], actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """n, RMSE and R^2 per group; R^2 is null when every actual is equal.

    Plain aggregates, so they can be grouped and run on any number of rows.
    """
    err = F.col(actual) - F.col(predicted)
    sums = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("sse"),
        F.var_pop(actual).alias("var"),
    )
    sst = F.col("var") * F.col("n")
    return sums.select(
        *keys,
        "n",
        F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
        F.when(sst > 0, F.lit(1.0) - F.col("sse") / sst).alias("r2"),
    )
