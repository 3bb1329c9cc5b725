"""Mixing sources: targets, words taken and positions against plain loops on made-up documents."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fieldrev.llm import curriculum

DOCS = "doc_id long, text string, source string, bucket string, words int"


def docs(spark, sizes):
    rows = [(i, " ".join(["w"] * n) if n is not None else None, source, "x", 1) for i, (n, source) in enumerate(sizes)]
    return spark.createDataFrame(rows, DOCS)


def plain_targets(sizes, weights=(5, 2, 1), volume=1.5):
    size = defaultdict(int)
    for n, source in sizes:
        size[source] += n or 0
    order = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), volume * sum(size.values())
    while True:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = {s for s in open_ if share[s] > 2 * size[s]}
        if not over:
            return size, target | share
        target |= {s: 2.0 * size[s] for s in over}
        left -= sum(2 * size[s] for s in over)
        open_ -= over


@pytest.mark.parametrize("names", [["a", "b", "c", "é", None], ["one"], ["", "B", "a", "Z"]])
def test_each_source_gives_its_target(spark, names):
    sizes = [(i * 7 % 40 + (400 if i == 5 else 0), names[min(i % 7, len(names) - 1)]) for i in range(300)] + [(None, names[0]), (0, names[-1])]
    size, target = plain_targets(sizes)
    got = curriculum.plan_curriculum(docs(spark, sizes)).collect()
    taken = defaultdict(int)
    assert sorted(r["doc_id"] for r in got) == list(range(len(sizes)))
    for r in got:
        n, source = sizes[r["doc_id"]]
        assert (r["size"], r["source"], r["source_size"]) == (n or 0, source, size[source])
        assert r["target"] == pytest.approx(target[source])
        assert all(0 <= use["position"] <= 1 and 0 < use["words"] <= r["size"] for use in r["uses"]) and len(r["uses"]) <= 2
        taken[source] += sum(use["words"] for use in r["uses"])
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in size)
    again = curriculum.plan_curriculum(docs(spark, sizes).repartition(5)).collect()
    assert sorted(got) == sorted(again)


def test_words_follow_the_schedules_over_time(spark):
    sizes = [(10, s) for s in "abc" for _ in range(2000)]
    order = curriculum.training_order(docs(spark, sizes), volume=0.5).collect()
    assert [r["position"] for r in order] == sorted(r["position"] for r in order)
    total = 0.5 * 60_000 / 8
    for source, schedule in zip("abc", curriculum.SCHEDULES):
        for t in (0.25, 0.5, 0.9):
            points = [(a, wa) for a, wa in schedule if a < t]
            (a, wa), (b, wb) = next((p, q) for p, q in zip(schedule, schedule[1:]) if p[0] < t <= q[0])
            wanted = total * curriculum.integral([*points, (t, wa + (wb - wa) * (t - a) / (b - a))])
            assert abs(sum(r["words"] for r in order if r["source"] == source and r["position"] < t) - wanted) <= 10


@pytest.mark.parametrize("schedule", [*curriculum.SCHEDULES, ((0, 0), (0.3, 0), (0.6, 2), (1, 0))])
def test_time_of_demand_inverts_the_integral(spark, schedule):
    shares = [0.0, 1e-9, 0.1, 0.5, 0.77, 1.0]
    df = spark.createDataFrame([(s,) for s in shares], "s double")
    times = df.select(curriculum.time_of_demand(F.col("s"), curriculum.segments(schedule))).collect()
    for share, (t,) in zip(shares, times):
        passed = [(a, w) for a, w in schedule if a < t]
        area = 0.0
        for (a, wa), (b, wb) in zip(schedule, schedule[1:]):
            end = min(b, t)
            if passed and end > a:
                area += (end - a) * (wa + wa + (wb - wa) * (end - a) / (b - a)) / 2
        assert math.isclose(area, share * curriculum.integral(schedule), abs_tol=1e-7)


def test_no_documents_and_no_words(spark):
    assert curriculum.plan_curriculum(docs(spark, [])).count() == 0
    got = curriculum.plan_curriculum(docs(spark, [(0, "a"), (None, None)])).collect()
    assert [(r["target"], r["uses"]) for r in got] == [(0.0, [])] * 2
