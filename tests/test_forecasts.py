"""The forecast reports, all read from one set of models fitted on the smallest tables."""

import math
import os
from dataclasses import replace

import pandas as pd
import pytest

from fieldrev.catalog import QUERIES
from fieldrev.operators.boosting import BoostSettings
from fieldrev.plans import forecast
from fieldrev.plans.features import GLOBAL_CATEGORIES, GLOBAL_NUMERIC, SEGMENT_GEOUNITS


@pytest.fixture(scope="module")
def report(spark, test_data_root):
    """Each report as a pandas frame; models are fitted once, with less patience than in production to save time."""
    with pytest.MonkeyPatch.context() as patch:
        for name in ("REVENUE_SETTINGS", "CELLMONTH_SETTINGS"):
            patch.setattr(forecast, name, replace(getattr(forecast, name), patience=4, max_trees=12))
        patch.setattr(forecast, "WALK_SETTINGS", BoostSettings(max_trees=8, patience=3))
        patch.setattr(forecast, "PILOT_SETTINGS", BoostSettings(max_trees=10))
        patch.setattr(forecast, "GLOBAL_PATIENCE", 4)
        patch.setattr(forecast, "SEARCH_TRIALS", 3)
        yield lambda name: QUERIES[name](spark, os.path.join(test_data_root, "sf0.001")).toPandas()


def test_quarterly_backtests_add_up(report):
    rows = report("segment_model_rows")
    scored = report("forecast_test_predictions")
    for name, prefix, target in [
        ("geounit_revenue_forecast", "revenue", "tickets_revenue"), ("geounit_cellmonth_forecast", "cellmonth", "operating_cellmonth"),
    ]:
        got = report(name).set_index(["geounit", "quarter"])
        actual = rows.groupby(["geounit", "quarter"])[target].sum()
        pd.testing.assert_series_equal(got.actual.sort_index(), actual.sort_index(), check_names=False)
        assert set(got.index.get_level_values(0)) <= set(SEGMENT_GEOUNITS)
        mine = scored[scored.model.str.startswith(prefix)]
        assert got.predicted.sum() == pytest.approx(mine.predicted.sum())
        known = got[got.predicted.notna() & (got.actual != 0)]
        assert (known.split == "test").all()
        assert (known.pct_error - 100 * (known.predicted - known.actual) / known.actual).abs().max() < 1e-6


def test_global_model_is_selected_tuned_and_scored(report):
    chosen = report("importance_feature_selection")
    assert set(chosen.feature) == {*GLOBAL_CATEGORIES, *GLOBAL_NUMERIC}
    assert (chosen.selected == (chosen.importance >= chosen.importance.median())).all()
    trials = report("hyperparameter_search")
    assert trials.trial.tolist() == [1, 2, 3] and trials.is_best.sum() == 1
    assert trials.valid_rmse[trials.is_best].item() == trials.valid_rmse.min()
    assert trials.n_trees.between(50, 100).all() and trials.max_depth.between(4, 6).all()
    periods = report("global_revenue_model")
    split = report("global_model_split")
    for grain in ("quarter", "month"):
        part = periods[periods.grain == grain].set_index("period")
        assert part.actual.to_dict() == pytest.approx(split.groupby(grain).tickets_revenue.sum().to_dict())
        assert part.predicted.map(math.isfinite).all()
    ends = report("split_boundary_predictions").set_index("grain")
    for grain in ("quarter", "month"):
        part = periods[periods.grain == grain].sort_values("period")
        train, test = part[part.split == "train"].iloc[-1], part[part.split == "test"].iloc[0]
        assert ends.loc[grain].tolist() == [train.period, train.predicted, test.period, test.predicted]


def test_curves_and_stopping_points_agree(report):
    curves, stops = report("learning_curve"), report("early_stopping_rounds").set_index("model")
    assert set(curves.model) == set(stops.index)
    for name, curve in curves.groupby("model"):
        errors, stop = curve.sort_values("round").valid_rmse.tolist(), stops.loc[name]
        assert len(errors) == stop.last_round + 1 and errors.index(min(errors)) == stop.best_round
        assert stop.last_round - stop.best_round <= stop.patience and stop.kept_trees == stop.best_round + 1


def test_importances_and_errors_of_each_model(report):
    shares = report("feature_importance")
    for _, own in shares.groupby("model"):
        own = own.sort_values("rank")
        assert own.importance.sum() == pytest.approx(100) and own.importance.is_monotonic_decreasing
    scored, metrics = report("forecast_test_predictions"), report("regression_metrics").set_index("model")
    for name, own in scored.groupby("model"):
        squares = ((own.actual - own.predicted) ** 2).sum()
        assert metrics.loc[name, "n"] == len(own) and metrics.loc[name, "rmse"] == pytest.approx(math.sqrt(squares / len(own)))


def test_each_quarter_is_tested_on_earlier_rows_alone(report):
    got, fact = report("walk_forward_validation").set_index("quarter"), report("global_model_split")
    assert got.index.tolist() == ["2023Q1", "2023Q2", "2023Q3", "2023Q4", "2024Q1", "2024Q2"]
    for quarter, row in got.iterrows():
        train, test = fact[fact.quarter < quarter].tickets_revenue, fact[fact.quarter == quarter].tickets_revenue
        assert (row.train_rows, row.test_rows, row.actual) == (len(train), len(test), pytest.approx(test.sum()))
        assert row.baseline_rmse == pytest.approx(math.sqrt(((test - train.mean()) ** 2).mean())) and math.isfinite(row.rmse)


def test_saved_model_scores_the_same(report):
    (row,) = report("model_save_reload").itertuples()
    assert row.same_parameters and row.max_abs_difference == 0 and row.rows_scored > 0
    parameters = report("global_model_parameters")
    assert parameters[parameters.parameter == "maxIter"].value.tolist() == [str(row.n_trees)]


def test_encoded_categories_cover_every_row(report):
    encoded, split = report("category_target_encoding"), report("global_model_split")
    assert len(encoded) == len(split) and encoded.filter(like="_encoded").notna().all().all()
    # Values that no training row has take the overall mean of the training rows.
    train, test = encoded[encoded.split == "train"], encoded[encoded.split == "test"]
    unseen = test[~test.rig_name.isin(train.rig_name)]
    assert (unseen.rig_name_encoded - train.tickets_revenue.mean()).abs().max() < 0.01
