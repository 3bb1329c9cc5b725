"""The revenue model that the ledger features are selected, split and exported for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrev.operators.boosting import BoostSettings, fit_boosted, regression_metrics
from fieldrev.operators.splits import hash_uniform, random_split
from fieldrev.plans.features import ledger_features

#: Shallow trees and a low rate: the features explain little of the revenue.
LEDGER_SETTINGS = BoostSettings(max_trees=60, learning_rate=0.05, max_depth=3, subsample=0.8, patience=10)


def numbered_features(exported: DataFrame) -> DataFrame:
    """The export's rows with revenue, its columns named ``feature_1`` and so on from the most informative."""
    names = [c for c in exported.columns if c not in ("posting_id", "revenue")]
    features = [F.col(c).alias(f"feature_{i}") for i, c in enumerate(names, 1)]
    return exported.where("revenue is not null").select("posting_id", *features, "revenue")


def predict_ledger_revenue(rows: DataFrame, settings: BoostSettings = LEDGER_SETTINGS, seed: int = 42) -> DataFrame:
    """Predictions for all ``rows`` (``posting_id``, features, ``revenue``) from a model of the 'train' rows alone.

    A fifth of the train rows, by a hash of the posting, decides when to stop;
    the model is then fitted on all of them.  If there are too few rows for
    both, every prediction is the train rows' mean, or 0 without any.
    """
    rows = random_split(rows, "posting_id", 0.2, seed).cache()
    train = rows.where("split = 'train'")
    output = ["posting_id", "split", F.col("revenue").alias("actual")]
    valid = hash_uniform(seed + 1, F.col("posting_id")) < 0.2
    fit_rows, valid_rows = train.where(~valid), train.where(valid)
    if fit_rows.isEmpty() or valid_rows.isEmpty():
        mean = train.agg(F.coalesce(F.avg("revenue"), F.lit(0.0))).first()[0]
        return rows.select(*output, F.lit(mean).alias("predicted"))
    features = {c: c for c in rows.columns if c.startswith("feature_")}
    fitted = fit_boosted("ledger", fit_rows, valid_rows, features, "revenue", settings, refit_rows=train)
    return fitted.model.transform(rows).select(*output, F.col("prediction").alias("predicted"))


def ledger_revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted revenue of every service ledger line, train and test."""
    return predict_ledger_revenue(numbered_features(ledger_features(spark, data_dir)))


def ledger_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and R^2 of the ledger revenue model on its train and test rows."""
    return regression_metrics(ledger_revenue_model(spark, data_dir), ["split"])
