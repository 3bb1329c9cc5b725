"""Operating days on hand-derived cases, against explicit chain walking."""

import datetime as dt
import random

from fieldrev.operators.intervals import covered_days, null_time_rows, operating_days, operating_days_by_month

SCHEMA = "entry_id long, activity_id string, geounit string, start_ts timestamp_ntz, end_ts timestamp_ntz, logged_at timestamp_ntz"


def t(month, day, hour=0, minute=0):
    return dt.datetime(2023, month, day, hour, minute)


CASES = [
    ("act1", t(1, 1, 8), t(1, 2, 10)), ("act1", t(1, 2, 12), t(1, 4, 9)),
    ("act2", t(1, 5, 8), t(1, 6, 17)), ("act2", t(1, 1, 8), t(1, 1, 17)),
    ("act3", t(1, 1, 8), t(1, 1, 23)), ("act3", t(1, 2, 1), t(1, 2, 5)),
    ("act4", t(1, 1), t(1, 10)), ("act4", t(1, 3), t(1, 4)),
    ("act5", t(1, 31, 22), t(2, 1, 2)),
    ("act6", t(1, 5), t(1, 2)),
    (None, t(1, 1), t(1, 2)),
    ("act7", None, t(1, 2)),
]
EXPECTED = {
    "act1": (4, t(1, 4, 9)), "act2": (3, t(1, 6, 17)), "act3": (2, t(1, 2, 5)),
    "act4": (12, t(1, 4)), "act5": (2, t(2, 1, 2)), "act6": (-2, t(1, 2)),
}


def journal(spark, cases):
    data = [(i, a, "G", s, e, t(3, 1)) for i, (a, s, e) in enumerate(cases)]
    return spark.createDataFrame(data, SCHEMA)


def test_hand_derived_cases(spark):
    got = {r.activity_id: (r.operating_days, r.oa_end) for r in operating_days(journal(spark, CASES)).collect()}
    assert got == EXPECTED


def test_null_time_rows_are_set_aside(spark):
    rows = null_time_rows(journal(spark, CASES)).collect()
    assert [r.activity_id for r in rows] == ["act7"]


def walk_chains(rows):
    """Row-by-row chain walk, the definition the job must match."""
    out = {}
    by_act = {}
    for a, g, s, e in rows:
        if a is None or s is None or e is None:
            continue
        by_act.setdefault(a, []).append((s, e, g is None, g or "", g))
    for a, items in by_act.items():
        items.sort(key=lambda x: x[:4])
        total, chain_start, prev_end = 0, None, None
        for s, e, _, _, _ in items:
            if prev_end is None or prev_end.date() != s.date():
                if chain_start is not None:
                    total += (prev_end.date() - chain_start.date()).days + 1
                chain_start = s
            prev_end = e
        total += (prev_end.date() - chain_start.date()).days + 1
        out[a] = (items[0][4], items[0][0], items[-1][1], total)
    return out


def test_matches_chain_walk_on_random_rows_in_any_order(spark):
    rng = random.Random(7)
    rows = []
    for i in range(1500):
        a = "hot" if rng.random() < 0.4 else f"a{rng.randrange(60)}"
        s = dt.datetime(2023, 1, 1) + dt.timedelta(hours=rng.randrange(24 * 40))
        e = s + dt.timedelta(hours=rng.randrange(-30, 90))
        g = rng.choice(["APG", "NAO", None])
        rows.append((a, g, s, e))
    rows += [rows[3], rows[3]]  # exact repeats count again
    expected = walk_chains(rows)
    data = [(i, a, g, s, e, t(3, 1)) for i, (a, g, s, e) in enumerate(rows)]
    df = spark.createDataFrame(data, SCHEMA)
    for frame in (df, df.repartition(7), df.orderBy("end_ts")):
        got = {
            r.activity_id: (r.geounit, r.oa_start, r.oa_end, r.operating_days)
            for r in operating_days(frame).collect()
        }
        assert got == expected


def plain_days(rows):
    """Dates of every chain and interval, counted one by one: by fiscal month, and distinct ones."""
    months, covered, by_act = {}, {}, {}
    for a, g, s, e in rows:
        by_act.setdefault(a, []).append((s, e, g is None, g or ""))
    one = dt.timedelta(days=1)

    def count(a, first, last, n):
        while first <= last:
            month = first.replace(day=1) if first.day <= 25 else (first.replace(day=1) + 31 * one).replace(day=1)
            months[a, month] = months.get((a, month), 0) + n
            first += one

    for a, items in by_act.items():
        dates = [(s.date(), e.date()) for s, e, _, _ in sorted(items)]
        covered[a] = len({s + i * one for s, e in dates for i in range((e - s).days + 1)})
        first = None
        for i, (s, e) in enumerate(dates):
            first = s if first is None else first
            if i + 1 == len(dates) or dates[i + 1][0] != e:
                count(a, first, e, 1)
                count(a, e + one, first - one, -1)
                first = None
    return {key: n for key, n in months.items() if n}, covered


def test_days_by_month_and_distinct_days_match_a_plain_count(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(1500):
        a = "hot" if rng.random() < 0.3 else f"a{rng.randrange(300)}"
        s = dt.datetime(2023, 11, 1) + dt.timedelta(hours=rng.randrange(24 * 200))
        rows.append((a, rng.choice(["APG", None]), s, s + dt.timedelta(hours=rng.choice([5, 30, 24 * 70, -40, -24 * 50]))))
    rows += rows[:50]  # re-entered
    months, covered = plain_days(rows)
    df = spark.createDataFrame([(i, *row, t(3, 1)) for i, row in enumerate(rows)], SCHEMA).repartition(5)
    got = operating_days_by_month(df).collect()
    assert {(r.activity_id, r.fiscal_month): r.operating_days for r in got} == months and len(got) == len(months)
    # An activity whose intervals are all reversed covers no date.
    assert {r.activity_id: r.calendar_days for r in covered_days(df).collect()} == {a: n for a, n in covered.items() if n}
    total = {}
    for (a, _), n in months.items():
        total[a] = total.get(a, 0) + n
    assert {r.activity_id: r.operating_days for r in operating_days(df).collect() if r.operating_days} == {a: n for a, n in total.items() if n}
