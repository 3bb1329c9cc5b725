"""Revenue and cell-month forecasts: per-geounit models and one tuned global model.

Fitting boosted trees is the expensive step, so each session fits a model
set once for the files in a data folder and the report queries (backtests, learning
curves, importances, metrics, predictions) read the fitted set.  The monthly fact
and the encoded rows are written out once, as the fits read them many times.  The models of
all geounits are fitted together, and so are the trials of the search and the
quarters of the walk-forward test.
"""

from __future__ import annotations

import math
import os
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrev.functions import pct_difference, quarter_label
from fieldrev.operators.allocation import FACT_KEYS
from fieldrev.operators.boosting import (
    CELLMONTH_SETTINGS,
    PILOT_SETTINGS,
    REVENUE_SETTINGS,
    BoostSettings,
    FittedBoost,
    fit_boosted,
    fit_together,
    regression_metrics,
    search,
)
from fieldrev.operators.encoding import TargetEncoding, fit_target_encoding
from fieldrev.operators.splits import ordered_split
from fieldrev.plans.features import (
    GLOBAL_CATEGORIES,
    GLOBAL_NUMERIC,
    GLOBAL_TARGET,
    GLOBAL_TEST,
    GLOBAL_TRAIN,
    SEGMENT_CATEGORIES,
    SEGMENT_GEOUNITS,
    global_model_split,
    global_rows,
    segment_rows,
)
from fieldrev.plans.tickets import ticket_fact_monthly
from fieldrev.session import scratch_dir, staged
from fieldrev.sources import read_table, write_table

SEGMENT_NUMERIC = ["unique_well_count"]
GLOBAL_PATIENCE = 20
GLOBAL_FINAL_TREES = 100
SEARCH_TRIALS = 10
SEARCH_SEED = 42
FIT_THREADS = 8
#: Models that are only tested on the next quarter.
WALK_SETTINGS = BoostSettings(max_trees=60, learning_rate=0.1, max_depth=4, subsample=0.7, patience=10)
MODEL_TABLES = ["field_tickets", "journal_intervals"]

_MEMO: dict = {}
_LOCK = threading.Lock()


def _version(spark: SparkSession, data_dir: str, name: str) -> tuple:
    table = read_table(spark, data_dir, name)
    changed = table.agg(F.count(F.lit(1)), F.max("_metadata.file_modification_time").cast("string")).first()
    return (*sorted(table.inputFiles()), *changed)


def _memo(spark: SparkSession, data_dir: str, what: str, build):
    """Build once per session, model set and input files; concurrent callers wait.

    The files count by name, row count and last change, so models never
    describe tables that have been replaced since.
    """
    key = (spark.sparkContext.applicationId, what, *(_version(spark, data_dir, name) for name in MODEL_TABLES))
    with _LOCK:
        lock = _MEMO.setdefault(("lock", *key), threading.Lock())
    with lock:
        if key not in _MEMO:
            _MEMO[key] = build()
        return _MEMO[key]


def _monthly_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _memo(spark, data_dir, "fact", lambda: staged(ticket_fact_monthly(spark, data_dir), "fact"))


def _fit_valid(train: DataFrame, columns: list[str], fraction: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """``columns`` of the earliest 80 % of training rows to fit, and of the latest 20 % to validate; too few rows do both."""
    parts = staged(ordered_split(train, "fiscal_month", FACT_KEYS, fraction).select(*columns, "part"), "split")
    present = {row["part"] for row in parts.select("part").distinct().collect()}
    if len(present) < 2:
        return parts.drop("part"), parts.drop("part")
    return parts.where(F.col("part") == "fit").drop("part"), parts.where(F.col("part") == "valid").drop("part")


def _columns(categories: list[str], numbers: list[str]) -> dict[str, str]:
    """Each feature and the numeric column that holds it."""
    return {**{c: f"{c}_encoded" for c in categories}, **{c: c for c in numbers}}


# --- per-geounit models ------------------------------------------------------

@dataclass
class SegmentModels:
    """One fitted model for each geounit; ``rows`` hold the encoded categories, too."""

    target: str
    prefix: str
    rows: DataFrame
    models: dict[str, FittedBoost] = field(default_factory=dict)


def _segment_models(spark, data_dir, target: str, prefix: str, settings: BoostSettings) -> SegmentModels:
    def build():
        fact = segment_rows(_monthly_fact(spark, data_dir))
        in_train = F.col("split") == "train"
        encoding = fit_target_encoding(fact.where(in_train), SEGMENT_CATEGORIES, target, FACT_KEYS, within=["geounit"])
        rows = staged(encoding.encode(fact, in_train), prefix)
        features = _columns(SEGMENT_CATEGORIES, SEGMENT_NUMERIC)
        present = {r[0] for r in rows.where(F.col("split") == "train").select("geounit").distinct().collect()}

        geos = [g for g in SEGMENT_GEOUNITS if g in present]
        used = [*features.values(), target]
        with ThreadPoolExecutor(max_workers=FIT_THREADS) as pool:
            parts = list(pool.map(lambda geo: _fit_valid(rows.where(in_train & (F.col("geounit") == geo)), used), geos))
        fitted = fit_together([f"{prefix}_{geo}" for geo in geos], parts, features, target, settings)
        return SegmentModels(target, prefix, rows, dict(zip(geos, fitted)))

    return _memo(spark, data_dir, f"segment:{prefix}", build)


def revenue_models(spark, data_dir) -> SegmentModels:
    return _segment_models(spark, data_dir, "tickets_revenue", "revenue", REVENUE_SETTINGS)


def cellmonth_models(spark, data_dir) -> SegmentModels:
    return _segment_models(spark, data_dir, "operating_cellmonth", "cellmonth", CELLMONTH_SETTINGS)


def _segment_predictions(seg: SegmentModels) -> DataFrame:
    """Test rows of each geounit scored by that geounit's model."""
    parts = []
    schema = "model string, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in seg.rows.select(*FACT_KEYS, "quarter").schema.fields
    ) + ", actual double, predicted double"
    for geo, fitted in seg.models.items():
        test = seg.rows.where((F.col("geounit") == geo) & (F.col("split") == "test"))
        scored = fitted.model.transform(test).select(
            F.lit(fitted.name).alias("model"), *FACT_KEYS, F.col("quarter"),
            F.col(seg.target).cast("double").alias("actual"), F.col("prediction").alias("predicted"),
        )
        parts.append(scored)
    if not parts:
        return seg.rows.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, parts)


def _segment_backtest(seg: SegmentModels) -> DataFrame:
    actual = seg.rows.groupBy("geounit", "quarter").agg(
        F.first("split").alias("split"), F.sum(seg.target).alias("actual")
    )
    predicted = _segment_predictions(seg).groupBy("geounit", "quarter").agg(F.sum("predicted").alias("predicted"))
    out = actual.join(predicted, ["geounit", "quarter"], "left")
    return out.select(
        "geounit", "quarter", "split", "actual", "predicted",
        F.when(F.col("predicted").isNotNull(), pct_difference("predicted", "actual")).alias("pct_error"),
    )


def geounit_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly backtest of per-geounit revenue models trained on 2023 rows."""
    return _segment_backtest(revenue_models(spark, data_dir))


def geounit_cellmonth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly backtest of per-geounit operating cell-month models."""
    return _segment_backtest(cellmonth_models(spark, data_dir))


# --- global model ------------------------------------------------------------

@dataclass
class GlobalModel:
    rows: DataFrame
    encoding: TargetEncoding
    pilot: FittedBoost
    selected: list[str]
    trials: list[dict]
    final: FittedBoost


def _draw_trials(n: int, seed: int) -> list[dict]:
    """Seeded random search space: trees 50-100, rate 0.01-0.3 (log), depth 4-6,
    L2 1e-8 to 1 (log, drawn but unused by these trees) and subsample 0.5-1."""
    rng = np.random.default_rng(seed)
    trials = []
    for i in range(n):
        trials.append(
            {
                "trial": i + 1,
                "n_trees": int(rng.integers(50, 101)),
                "learning_rate": float(math.exp(rng.uniform(math.log(0.01), math.log(0.3)))),
                "max_depth": int(rng.integers(4, 7)),
                "l2_drawn": float(math.exp(rng.uniform(math.log(1e-8), math.log(1.0)))),
                "subsample": float(rng.uniform(0.5, 1.0)),
            }
        )
    return trials


def encoded_global_rows(rows: DataFrame) -> tuple[DataFrame, TargetEncoding]:
    """The global model's rows with encoded categories, and the encoding that the train rows gave."""
    in_train = F.col("split") == "train"
    encoding = fit_target_encoding(rows.where(in_train), GLOBAL_CATEGORIES, GLOBAL_TARGET, FACT_KEYS)
    return encoding.encode(rows, in_train), encoding


def global_model(spark: SparkSession, data_dir: str) -> GlobalModel:
    def build():
        rows, encoding = encoded_global_rows(global_rows(_monthly_fact(spark, data_dir)))
        rows = staged(rows, "global")
        train = rows.where(F.col("split") == "train")
        columns = _columns(GLOBAL_CATEGORIES, GLOBAL_NUMERIC)
        pilot = fit_boosted("pilot", train, None, columns, GLOBAL_TARGET, PILOT_SETTINGS)
        median = float(np.median(list(pilot.importances.values())))
        selected = [f for f in pilot.features if pilot.importances[f] >= median]
        chosen = {name: columns[name] for name in selected}
        fit, valid = _fit_valid(train, [*chosen.values(), GLOBAL_TARGET])
        drawn = _draw_trials(SEARCH_TRIALS, SEARCH_SEED)
        settings = [
            BoostSettings(
                max_trees=t["n_trees"], learning_rate=t["learning_rate"], max_depth=t["max_depth"],
                subsample=t["subsample"], patience=GLOBAL_PATIENCE, seed=SEARCH_SEED,
            )
            for t in drawn
        ]
        tried = search(fit, valid, chosen, GLOBAL_TARGET, settings, GLOBAL_FINAL_TREES)
        trials = [{**t, "valid_rmse": trial.error} for t, trial in zip(drawn, tried)]
        best = min(trials, key=lambda t: (t["valid_rmse"], t["trial"]))
        final_settings = BoostSettings(
            max_trees=GLOBAL_FINAL_TREES, learning_rate=best["learning_rate"], max_depth=best["max_depth"],
            subsample=best["subsample"], patience=GLOBAL_PATIENCE, seed=SEARCH_SEED,
        )
        # The number of trees is found on rows that the trees don't see; then all training rows count.
        final = fit_boosted(
            "global", fit, valid, chosen, GLOBAL_TARGET, final_settings, refit_rows=train, trial=tried[best["trial"] - 1]
        )
        return GlobalModel(rows, encoding, pilot, selected, trials, final)

    return _memo(spark, data_dir, "global", build)


def _global_scored(gm: GlobalModel) -> DataFrame:
    return gm.final.model.transform(gm.rows).withColumn("predicted", F.col("prediction"))


def global_revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted revenue of the global model by quarter and month."""
    scored = _global_scored(global_model(spark, data_dir))
    parts = [
        scored.groupBy(F.lit(grain).alias("grain"), F.col(grain).alias("period")).agg(
            F.first("split").alias("split"),
            F.sum(GLOBAL_TARGET).alias("actual"),
            F.sum("predicted").alias("predicted"),
        )
        for grain in ["quarter", "month"]
    ]
    return parts[0].unionByName(parts[1])


def importance_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pilot-model importance of the 13 candidates; those at or above the median are kept."""
    gm = global_model(spark, data_dir)
    rows = [(f, float(gm.pilot.importances[f]), f in gm.selected) for f in gm.pilot.features]
    return spark.createDataFrame(rows, "feature string, importance double, selected boolean")


def hyperparameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten seeded trials with their validation RMSE; the lowest is marked best."""
    gm = global_model(spark, data_dir)
    best = min(gm.trials, key=lambda t: (t["valid_rmse"], t["trial"]))["trial"]
    rows = [
        (t["trial"], t["n_trees"], t["learning_rate"], t["max_depth"], None, t["subsample"],
         float(t["valid_rmse"]), t["trial"] == best)
        for t in gm.trials
    ]
    return spark.createDataFrame(
        rows,
        "trial int, n_trees int, learning_rate double, max_depth int, l2_leaf_reg double, "
        "subsample double, valid_rmse double, is_best boolean",
    )


def walk_forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The global model retrained before each quarter on all earlier months, and tested on that quarter."""
    first, last = GLOBAL_TRAIN[0], GLOBAL_TEST[1]
    rows = _monthly_fact(spark, data_dir).where(F.col("fiscal_month").between(first, last))
    rows = rows.withColumn("quarter", quarter_label("fiscal_month"))
    quarters = sorted(row["quarter"] for row in rows.select("quarter").distinct().collect())
    columns = _columns(GLOBAL_CATEGORIES, GLOBAL_NUMERIC)

    def encode(quarter: str) -> tuple[str, DataFrame, DataFrame]:
        """Earlier rows and the quarter's own, written out so that no lookup table stays in memory."""
        train, test = rows.where(F.col("quarter") < quarter), rows.where(F.col("quarter") == quarter)
        encoding = fit_target_encoding(train, GLOBAL_CATEGORIES, GLOBAL_TARGET, FACT_KEYS)
        return quarter, staged(encoding.encode(train, F.lit(True)), "known"), staged(encoding.encode(test), "next")

    def test_quarter(encoded: tuple[str, DataFrame, DataFrame], fitted: FittedBoost) -> DataFrame:
        _, known, test = encoded
        n, mean = known.agg(F.count(F.lit(1)), F.avg(GLOBAL_TARGET)).first()
        actual, predicted = F.col(GLOBAL_TARGET), F.col("prediction")
        rmse = lambda guess: F.sqrt(F.avg((actual - guess) * (actual - guess)))
        return fitted.model.transform(test).groupBy("quarter").agg(
            F.lit(n).cast("long").alias("train_rows"),
            F.count(F.lit(1)).alias("test_rows"),
            F.sum(actual).alias("actual"),
            F.sum(predicted).alias("predicted"),
            rmse(predicted).alias("rmse"),
            rmse(F.lit(mean)).alias("baseline_rmse"),
        )

    # The first quarter has no earlier rows.
    with ThreadPoolExecutor(max_workers=FIT_THREADS) as pool:
        encoded = list(pool.map(encode, quarters[1:]))
    names, known = [f"before_{quarter}" for quarter, _, _ in encoded], [rows for _, rows, _ in encoded]
    used = [*columns.values(), GLOBAL_TARGET]
    fitted = fit_together(names, [_fit_valid(rows, used) for rows in known], columns, GLOBAL_TARGET, WALK_SETTINGS, refit_rows=known)
    tested = [test_quarter(*pair) for pair in zip(encoded, fitted)]
    shape = "quarter string, train_rows long, test_rows long, actual double, predicted double, rmse double, baseline_rmse double"
    return reduce(DataFrame.unionByName, tested, spark.createDataFrame([], shape))


# --- reports over every fitted model -----------------------------------------

def all_models(spark, data_dir) -> list[FittedBoost]:
    """Every fitted model; the three independent sets are built concurrently."""
    with ThreadPoolExecutor(max_workers=3) as pool:
        rev = pool.submit(revenue_models, spark, data_dir)
        cell = pool.submit(cellmonth_models, spark, data_dir)
        glob = pool.submit(global_model, spark, data_dir)
        out = list(rev.result().models.values()) + list(cell.result().models.values())
        out.append(glob.result().final)
    return out


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and validation RMSE after each boosting round of every model."""
    rows = [
        (m.name, i, float(t), float(v))
        for m in all_models(spark, data_dir)
        for i, (t, v) in enumerate(zip(m.train_rmse, m.valid_rmse))
    ]
    return spark.createDataFrame(rows, "model string, round int, train_rmse double, valid_rmse double")


def early_stopping_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best validation round, stopping round and kept trees of every model."""
    rows = [
        (m.name, m.settings.patience, m.best_round, m.last_round, m.kept_trees)
        for m in all_models(spark, data_dir)
    ]
    return spark.createDataFrame(rows, "model string, patience int, best_round int, last_round int, kept_trees int")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of every model ranked by their share of importance."""
    rows = []
    for m in all_models(spark, data_dir):
        order = sorted(m.importances.items(), key=lambda kv: (-kv[1], kv[0]))
        rows += [(m.name, i + 1, f, float(v)) for i, (f, v) in enumerate(order)]
    return spark.createDataFrame(rows, "model string, rank int, feature string, importance double")


def forecast_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test row with its actual target and its model's prediction."""
    cols = ["model", *FACT_KEYS, "actual", "predicted"]
    seg = [
        _segment_predictions(revenue_models(spark, data_dir)).select(*cols),
        _segment_predictions(cellmonth_models(spark, data_dir)).select(*cols),
    ]
    gm = global_model(spark, data_dir)
    test = _global_scored(gm).where(F.col("split") == "test").select(
        F.lit("global").alias("model"), *FACT_KEYS,
        F.col(GLOBAL_TARGET).alias("actual"), F.col("predicted"),
    )
    return reduce(DataFrame.unionByName, [*seg, test])


def model_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE and R^2 of every model."""
    return regression_metrics(forecast_test_predictions(spark, data_dir), ["model"])


def split_boundary_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted totals of the last training and first test period, per grain."""
    periods = global_revenue_model(spark, data_dir)
    last_train = periods.where(F.col("split") == "train").groupBy("grain").agg(
        F.max("period").alias("last_train_period"), F.max_by("predicted", "period").alias("last_train_predicted")
    )
    first_test = periods.where(F.col("split") == "test").groupBy("grain").agg(
        F.min("period").alias("first_test_period"), F.min_by("predicted", "period").alias("first_test_predicted")
    )
    return last_train.join(first_test, "grain", "full")


def save_global_model(spark: SparkSession, data_dir: str, path: str | None = None) -> str:
    """Write the tuned global model and its category encoding, replacing any earlier copy."""
    gm = global_model(spark, data_dir)
    path = path or os.path.join(scratch_dir(spark, "models"), "global_revenue_model")
    gm.final.model.write().overwrite().save(os.path.join(path, "trees"))
    write_table(gm.encoding.values, os.path.join(path, "category_values"))
    write_table(gm.encoding.means, os.path.join(path, "target_means"))
    return path


def load_global_model(spark: SparkSession, path: str) -> tuple[TargetEncoding, PipelineModel]:
    """The saved encoding and trees; together they score rows of the monthly fact."""
    values, means = (spark.read.parquet(os.path.join(path, name)) for name in ("category_values", "target_means"))
    encoding = TargetEncoding(values, means, GLOBAL_CATEGORIES, FACT_KEYS)
    return encoding, PipelineModel.load(os.path.join(path, "trees"))


def _parameters(model: PipelineModel) -> list[tuple[int, str, str, str]]:
    """(stage, kind, parameter, value) of every parameter of every stage."""
    return [
        (i, type(stage).__name__, p.name, str(stage.getOrDefault(p)))
        for i, stage in enumerate(model.stages)
        for p in stage.params
        if stage.isDefined(p)
    ]


def global_model_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parameter of every stage of the tuned global model."""
    rows = _parameters(global_model(spark, data_dir).final.model)
    return spark.createDataFrame(rows, "stage int, kind string, parameter string, value string")


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the global model, reload it and compare its test predictions and parameters."""
    gm = global_model(spark, data_dir)
    encoding, reloaded = load_global_model(spark, save_global_model(spark, data_dir))
    test = gm.rows.where(F.col("split") == "test")
    anew = encoding.encode(test.drop(*[f"{c}_encoded" for c in GLOBAL_CATEGORIES]))
    # Fact keys are never null, so an equi-join pairs each row's two scores.
    a = gm.final.model.transform(test).select(*FACT_KEYS, F.col("prediction").alias("a"))
    b = reloaded.transform(anew).select(*FACT_KEYS, F.col("prediction").alias("b"))
    diff = a.join(b, FACT_KEYS, "inner")
    loaded_gbt = reloaded.stages[-1]
    same = _parameters(gm.final.model) == _parameters(reloaded)
    summary = diff.agg(
        F.count(F.lit(1)).alias("rows_scored"),
        F.coalesce(F.max(F.abs(F.col("a") - F.col("b"))), F.lit(0.0)).alias("max_abs_difference"),
    )
    return summary.select(
        F.lit("global").alias("model"), "rows_scored", "max_abs_difference",
        F.lit(bool(same)).alias("same_parameters"), F.lit(int(loaded_gbt.getNumTrees)).alias("n_trees"),
    )


def category_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global split rows with each category replaced by its smoothed training-row revenue mean."""
    encoded, _ = encoded_global_rows(global_model_split(spark, data_dir))
    return encoded.select(*FACT_KEYS, "split", GLOBAL_TARGET, *[f"{c}_encoded" for c in GLOBAL_CATEGORIES])
