"""The filter audit against a plain count over all orders, on made-up documents that arrive in several files."""

import re
from itertools import permutations

import pytest

from fieldrev.llm import filter_audit

LONG = " ".join(f"w{i}" for i in range(120))
TEXTS = [
    LONG, LONG + " #", LONG.upper(), "few words", "few FEW #", "same " * 150, "", None, " \t\n", "A" * 10 + "b" * 90, "A" * 11 + "b" * 89,
]


def failed(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = [
        len(words) < 100, 100 * len(set(words)) < 80 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 10 * len(text), bool(re.search(r"[#$%&*|]", text)),
    ]
    return {name for name, fails in zip("ABCD", tests) if fails}


def plain_report(docs, labels):
    first, report = {}, {}
    for i, text, _ in sorted(docs, key=lambda d: d[0]):
        first.setdefault(text or "", i)
    fails = [(lang or "", failed(text or "") | ({"E"} if first[text or ""] != i else set()), labels.get(i, (0, 0))) for i, text, lang in docs]
    shapley = {}
    for order in map("".join, permutations("ABCDE")):
        for part in {f[0] for f in fails}:
            rows, gone = [f for f in fails if f[0] == part], set()
            for step, name in enumerate(order, 1):
                hit = [f for f in rows if name in f[1]]
                new = [f for f in hit if not f[1] & gone]
                gone.add(name)
                shapley[part, name] = shapley.get((part, name), 0) + len(new)
                report[part, order, step] = [
                    sum(not f[1] & gone for f in rows), len(new), len(hit) - len(new), sum(f[1] == {name} for f in rows),
                    sum(f[2][0] == 1 for f in new), sum(f[2][1] == 1 for f in new),
                ]
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in report.items()}


@pytest.mark.parametrize("files_per_batch", [1, 3, 10])
def test_report_equals_a_plain_count(spark, tmp_path, files_per_batch):
    docs = [(100 - 9 * turn + i * 200, text, [None, "en", "de"][(i + turn) % 3]) for turn in range(5) for i, text in enumerate(TEXTS)]
    labels = {i: (i // 9 % 3, i // 7 % 2) for i, _, _ in docs[::2]}
    # Larger ids land first, so that later files take the place of earlier originals.
    for turn in range(5):
        part = docs[turn * len(TEXTS) : (turn + 1) * len(TEXTS)]
        spark.createDataFrame(part, "doc_id long, text string, lang string").coalesce(1).write.mode("append").parquet(f"{tmp_path}/docs")
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()] + [(None, 1, 1), (100, None, None)], "doc_id long, quality int, toxic int")
    counters = filter_audit.count_filter_masks(spark, f"{tmp_path}/doc[s]", marks, f"{tmp_path}/state", files_per_batch)
    got = {tuple(row[:3]): tuple(row[3:]) for row in filter_audit.order_report(counters).collect()}
    assert got == plain_report(docs, labels)


def test_later_files_go_on_from_the_kept_state(spark, tmp_path):
    def land(*rows):
        spark.createDataFrame(rows, "doc_id long, text string, lang string, mask string").coalesce(1).write.mode("append").parquet(f"{tmp_path}/docs")
        found = filter_audit.count_filter_masks(spark, f"{tmp_path}/doc[s]", marks, f"{tmp_path}/state", 1)
        return {(row["part"], row["mask"]): row["n"] for row in found.groupBy("part", "mask").sum("n").toDF("part", "mask", "n").collect()}

    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert land() == {}
    assert land((7, LONG, "en", "x"), (None, LONG, "de", "x")) == {("en", 0): 1, ("de", 16): 1}
    assert land((7, LONG, "en", "x")) == {("en", 0): 1, ("en", 16): 1, ("de", 16): 1}
    assert land((3, LONG, "fr", "x")) == {("fr", 0): 1, ("en", 16): 2, ("de", 16): 1}
