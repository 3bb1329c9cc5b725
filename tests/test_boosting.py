"""Boosted trees recover a planted signal, stop by patience and survive a save and reload."""

import random
import tempfile

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from fieldrev.operators import encoding as encodings
from fieldrev.operators import trees
from fieldrev.operators.boosting import BoostSettings, fit_boosted, fit_together, regression_metrics, search, stopping_point
from fieldrev.operators.encoding import fit_target_encoding


def planted(spark, n=600, seed=5):
    rng = random.Random(seed)
    cats = [f"rig{i}" for i in range(40)]
    effect = {c: rng.uniform(0, 100) for c in cats}
    rows = []
    for i in range(n):
        c = rng.choice(cats)
        w = rng.randint(1, 5)
        rows.append((i, c, w, effect[c] + 30.0 * w + rng.gauss(0, 5)))
    return spark.createDataFrame(rows, "id long, rig string, wells int, y double")


FEATURES = {"rig": "rig_encoded", "wells": "wells"}


def encoded(train, *others):
    """``train`` and other rows with the rigs as numbers learnt from ``train``."""
    encoding = fit_target_encoding(train, ["rig"], "y", ["id"])
    return [encoding.encode(train, F.lit(True)), *map(encoding.encode, others)]


def test_rows_are_encoded_without_a_shuffle(spark, monkeypatch):
    df = planted(spark)
    encoding = fit_target_encoding(df, ["rig"], "y", ["id"])
    automatic = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Spark's own guess of a table's size must not matter.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        small = encoding.encode(df)
        assert "SortMergeJoin" not in small._jdf.queryExecution().executedPlan().toString()
        monkeypatch.setattr(encodings, "BROADCAST_MEANS_LIMIT", 0)
        large = encoding.encode(df)
        assert "SortMergeJoin" in large._jdf.queryExecution().executedPlan().toString()
        assert sorted(small.collect()) == sorted(large.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", automatic)


def test_planted_signal_beats_the_mean(spark):
    df = planted(spark)
    train, test = df.where(F.col("id") < 450), df.where(F.col("id") >= 450)
    train, test = encoded(train, test)
    fit, valid = train.where(F.col("id") < 360), train.where(F.col("id") >= 360)
    fitted = fit_boosted("m", fit, valid, FEATURES, "y", BoostSettings(max_trees=60, learning_rate=0.3, max_depth=3, patience=5))
    assert fitted.kept_trees == fitted.best_round + 1
    assert len(fitted.train_rmse) == fitted.last_round + 1 and fitted.train_rmse[-1] < fitted.train_rmse[0]
    assert abs(sum(fitted.importances.values()) - 100.0) < 1e-6
    mean = train.agg(F.avg("y")).first()[0]
    scored = fitted.model.transform(test).select(F.lit("m").alias("model"), F.col("y").alias("actual"), F.col("prediction").alias("predicted"))
    baseline = test.select(F.lit("m").alias("model"), F.col("y").alias("actual"), F.lit(mean).alias("predicted"))
    model_rmse = regression_metrics(scored, ["model"]).first().rmse
    mean_rmse = regression_metrics(baseline, ["model"]).first().rmse
    assert model_rmse < 0.5 * mean_rmse
    path = tempfile.mkdtemp(prefix="fieldrev-model-test-")
    fitted.model.write().overwrite().save(path)
    again = PipelineModel.load(path).transform(test).select("id", F.col("prediction").alias("b"))
    diff = fitted.model.transform(test).select("id", "prediction").join(again, "id")
    assert diff.agg(F.max(F.abs(F.col("prediction") - F.col("b")))).first()[0] == 0.0


def test_same_seed_same_predictions(spark):
    (df,) = encoded(planted(spark, n=200))
    s = BoostSettings(max_trees=8, learning_rate=0.3, max_depth=3, subsample=0.8)
    a = fit_boosted("a", df, None, FEATURES, "y", s).model.transform(df).select("id", "prediction")
    b = fit_boosted("b", df, None, FEATURES, "y", s).model.transform(df).select("id", F.col("prediction").alias("p2"))
    assert a.join(b, "id").where(F.col("prediction") != F.col("p2")).count() == 0


def test_patience_ends_at_the_first_exhausted_run():
    late_minimum = [3.0, 2.0] + [2.5] * 40 + [1.0] * 5
    assert stopping_point(late_minimum, 20, 1000) == (1, 21)
    assert stopping_point(late_minimum, None, 47) == (42, 46)
    assert stopping_point([3.0, 2.0, 1.0], 20, 1000) == (2, 22)


def test_row_order_does_not_change_predictions(spark):
    df = planted(spark, n=300)
    s = BoostSettings(max_trees=6, learning_rate=0.3, max_depth=3, subsample=0.6)
    # The encoding is learnt from the rows in their new order, too.
    fit = lambda rows: fit_boosted("m", encoded(rows)[0], None, FEATURES, "y", s).model.transform(*encoded(df)).select("id", "prediction")
    other = fit(df.orderBy(F.desc("y")).repartition(5)).withColumnRenamed("prediction", "other")
    assert fit(df).join(other, "id").where(F.abs(F.col("prediction") - F.col("other")) > 1e-6).count() == 0


def test_one_training_row_fits(spark):
    (row,) = encoded(planted(spark, n=1))
    fitted = fit_boosted("m", row, row, FEATURES, "y", BoostSettings(max_trees=5, patience=2), refit_rows=row)
    assert fitted.model.transform(row).first()["prediction"] == row.first()["y"]


def test_models_fitted_together_share_jobs_and_match_lone_ones(spark):
    (df,) = encoded(planted(spark, n=400))
    parts = [(df.where(F.col("id") % 4 == i), None) for i in range(4)]
    s = BoostSettings(max_trees=6, learning_rate=0.3, max_depth=3)
    sc, jobs = spark.sparkContext, {}

    def counted(name, fit):
        sc.setJobGroup(name, name)
        fitted = fit()
        jobs[name] = len(sc.statusTracker().getJobIdsForGroup(name))
        return fitted

    together = counted("together", lambda: fit_together(["a", "b", "c", "d"], parts, FEATURES, "y", s))
    alone = counted("alone", lambda: fit_boosted("c", *parts[2], FEATURES, "y", s))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs["together"] < 1.5 * jobs["alone"]
    a = together[2].model.transform(df).select("id", F.col("prediction").alias("a"))
    assert alone.model.transform(df).join(a, "id").where(F.abs(F.col("prediction") - F.col("a")) > 1e-6).count() == 0


def test_a_small_model_takes_as_many_jobs_for_many_trees_as_for_few(spark):
    (df,) = encoded(planted(spark, n=200))
    sc, jobs = spark.sparkContext, {}
    for n in (2, 12):
        sc.setJobGroup(f"{n} trees", "fit")
        assert fit_boosted("m", df, None, FEATURES, "y", BoostSettings(max_trees=n, max_depth=3)).kept_trees == n
        jobs[n] = len(sc.statusTracker().getJobIdsForGroup(f"{n} trees"))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[2] == jobs[12]


def test_large_and_small_models_grow_the_same_trees(spark, monkeypatch):
    (df,) = encoded(planted(spark, n=400))
    # Several blocks of rows, as large inputs have.
    monkeypatch.setattr(trees, "_SMALL_PARTITION", 100)
    s = BoostSettings(max_trees=8, learning_rate=0.3, max_depth=3, subsample=0.8, patience=3)
    fit = lambda: fit_together(["a", "b"], [(df.where("id < 150"), df.where("id >= 300")), (df.where("id < 300"), None)], FEATURES, "y", s)
    small = fit()
    monkeypatch.setattr(trees, "_ONE_TASK", 200)
    mixed = fit()
    for a, b in zip(small, mixed):
        assert (a.train_rmse, a.valid_rmse, a.importances) == (b.train_rmse, b.valid_rmse, b.importances)
        assert a.model.stages[-1].getOrDefault("trees") == b.model.stages[-1].getOrDefault("trees")


def test_each_tree_draws_its_rows_once(monkeypatch):
    rng = np.random.default_rng(3)
    bins = rng.integers(0, trees.BINS, (3, 500)).astype(np.uint8)
    rows = trees.Rows((0, 0), bins, bins[0] + 2.0 * bins[1], np.zeros(500, bool))
    draw, drawn = np.random.default_rng, []
    monkeypatch.setattr(np.random, "default_rng", lambda seed: drawn.append(seed) or draw(seed))
    settings = BoostSettings(max_trees=4, learning_rate=0.5, max_depth=4, subsample=0.7)
    _, model = trees._grow_in_task([trees.Growing(0, settings)], 3, (0, iter([rows])))
    # The errors of the last tree are found at the start of a fifth one.
    assert len(model.trees) == 4 and len(drawn) <= 5
    assert model.fit_rmse[-1] < model.fit_rmse[0]


def test_chosen_trial_is_fitted_without_growing_it_again(spark):
    (df,) = encoded(planted(spark, n=300))
    fit, valid = df.where("id < 200"), df.where("id >= 200")
    settings = [BoostSettings(max_trees=n, learning_rate=rate, max_depth=3, subsample=0.8, patience=4) for n, rate in ((3, 0.3), (9, 0.1))]
    trials = search(fit, valid, FEATURES, "y", settings, budget=12)
    for own, trial in zip(settings, trials):
        assert trial.error == min(fit_boosted("alone", fit, valid, FEATURES, "y", own).valid_rmse)
    final = BoostSettings(max_trees=12, learning_rate=0.3, max_depth=3, subsample=0.8, patience=4)
    anew = fit_boosted("m", fit, valid, FEATURES, "y", final, refit_rows=df)
    reused = fit_boosted("m", fit, valid, FEATURES, "y", final, refit_rows=df, trial=trials[0])
    assert (anew.train_rmse, anew.valid_rmse, anew.last_round) == (reused.train_rmse, reused.valid_rmse, reused.last_round)
    assert anew.model.stages[-1].getOrDefault("trees") == reused.model.stages[-1].getOrDefault("trees")
