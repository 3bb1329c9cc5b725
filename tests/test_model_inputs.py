import math
import random

import pytest
from pyspark.sql import functions as F

from fieldrev.operators.boosting import regression_metrics, stopping_point
from fieldrev.operators.encoding import fit_target_encoding, label_encode
from fieldrev.operators.information import mutual_information
from fieldrev.operators.splits import ordered_split, random_split


def test_ordered_split_is_exact_and_ordered(spark):
    rows = [(m, f"k{i}") for m in range(1, 6) for i in range(m * 7)]
    df = spark.createDataFrame(rows, "month int, key string").repartition(5)
    out = ordered_split(df, "month", ["key", "month"], 0.8).collect()
    fit = [r for r in out if r.part == "fit"]
    valid = [r for r in out if r.part == "valid"]
    assert len(fit) == int(0.8 * len(rows)) and len(out) == len(rows)
    assert max(r.month for r in fit) <= min(r.month for r in valid)


def test_random_split_is_stable_and_near_share(spark):
    df = spark.range(20000).withColumnRenamed("id", "posting_id")
    a = {r.posting_id: r.split for r in random_split(df, "posting_id").collect()}
    b = {r.posting_id: r.split for r in random_split(df.repartition(13), "posting_id").collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert abs(share - 0.2) <= 3 * math.sqrt(0.16 / len(a))


def test_label_encoding_ranks_by_code_point(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, None), (4, "b")], "id int, c string")
    got = {r.id: r.c for r in label_encode(df, ["c"]).collect()}
    assert got == {1: 2, 2: 1, 3: 0, 4: 2}


def test_mutual_information_of_copy_and_noise(spark):
    rows = [(i % 2, i % 2, (i // 2) % 2) for i in range(400)]
    df = spark.createDataFrame(rows, "y int, same int, other int")
    got = {r.feature: r.mutual_information for r in mutual_information(df, ["same", "other"], "y").collect()}
    assert got["same"] == pytest.approx(math.log(2))
    assert got["other"] == pytest.approx(0.0, abs=1e-12)


def test_columns_of_any_width_score_nothing_by_chance(spark):
    rng = random.Random(4)
    rows = [(i % 10, f"id{i}", rng.randrange(3000), rng.randrange(500), rng.randrange(8), (i % 10) // 2 if rng.random() < 0.5 else 9) for i in range(6000)]
    df = spark.createDataFrame(rows, "y int, id string, pairs int, dozens int, few int, half int")
    got = {r.feature: r.mutual_information for r in mutual_information(df, ["id", "pairs", "dozens", "few", "half"], "y").collect()}
    assert got.pop("half") > 0.5
    assert all(score < 0.05 for score in got.values()), got


def test_mutual_information_of_text_with_missing_values(spark):
    # A missing value is a category of its own; unique values tell nothing.
    rows = [(i % 2, None if i % 2 else "x", "a" if i % 2 else "b", f"id{i}") for i in range(400)]
    df = spark.createDataFrame(rows, "y int, gap string, text string, unique string")
    got = {r.feature: r.mutual_information for r in mutual_information(df, ["gap", "text", "unique"], "y").collect()}
    assert got["gap"] == pytest.approx(math.log(2))
    assert got["text"] == pytest.approx(math.log(2))
    assert got["unique"] == pytest.approx(0.0, abs=1e-12)


def test_regression_metrics_closed_form(spark):
    df = spark.createDataFrame([("m", 1.0, 1.0), ("m", 2.0, 2.0), ("m", 3.0, 4.0)], "model string, actual double, predicted double")
    row = regression_metrics(df, ["model"]).first()
    assert (row.n, row.rmse, row.r2) == (3, pytest.approx(math.sqrt(1 / 3)), pytest.approx(0.5))
    same = spark.createDataFrame([("m", 2.0, 1.0), ("m", 2.0, 3.0)], "model string, actual double, predicted double")
    assert regression_metrics(same, ["model"]).first().r2 is None


def test_patience_rule():
    curve = [1.0 - 0.01 * i for i in range(16)] + [2.0] * 100
    assert stopping_point(curve, 50, 1000) == (15, 65)
    assert stopping_point(curve, 50, 40) == (15, 39)
    assert stopping_point([3.0, 1.0, 1.0], None, 3) == (1, 2)


def test_target_encoding_never_shows_a_row_its_own_target(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice("ABC"), rng.choice(["x", "y", None, f"id{i}"]), rng.uniform(0, 10) if i % 9 else None) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, geo string, c string, y double")
    train, later = df.where("id < 300"), df.where("id >= 300")
    encoding = fit_target_encoding(train, ["c"], "y", ["id"], within=["geo"], folds=4, smoothing=3.0)
    folds = {r.id: r.f for r in df.select("id", F.pmod(F.xxhash64("id"), F.lit(4)).alias("f")).collect()}

    def mean(geo, value, fold):
        known = [(r[2], r[3]) for r in rows[:300] if r[1] == geo and r[3] is not None and folds[r[0]] != fold]
        overall = sum(y for _, y in known) / len(known)
        own = [y for c, y in known if c is not None and c == value]
        return (sum(own) + 3 * overall) / (len(own) + 3)

    got = {r.id: r.c_encoded for r in encoding.encode(train, F.lit(True)).unionByName(encoding.encode(later)).collect()}
    assert len(got) == 400
    for i, geo, value, _ in rows:
        assert got[i] == pytest.approx(mean(geo, value, folds[i] if i < 300 else None), abs=1e-5)
    assert fit_target_encoding(train.limit(0), ["c"], "y", ["id"]).encode(later).where("c_encoded = 0").count() == 100
