"""URL lists, repeated lines, near duplicates and benchmark copies on small made-up rows."""

import itertools
import re

import numpy as np
import pytest
import xxhash

from fieldrev.llm import arrow_text, decontamination, line_dedup, simhash, url_filter

DOCS = "doc_id long, text string, line_hash string, fingerprint string"


def docs(spark, rows):
    """Rows of (doc_id, text), with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCS)


def test_longest_rule_wins(spark):
    rules = [*url_filter.PAGE_RULES, url_filter.Rule("allow", "good.com", "/de/shop"), url_filter.Rule("block", "org", "/")]
    cases = {
        "http://A.Example.org/es/1": "block", "https://example.org/en/12?x": "block", "https://example.org/en/2": "block",
        "http://x.com/de/1": "block", "http://good.com/de/shopping": "allow", "http://good.com/de/": "block",
        "http://com#/de/": "allow", "no url": "allow", None: "allow", "": "allow",
    }
    df = spark.createDataFrame([(u, 1) for u in cases], "url string, url_verdict int")
    got = {r["url"]: r["url_verdict"]["verdict"] for r in url_filter.filter_urls(df, rules).collect()}
    assert got == cases
    assert url_filter.split_url("HTTP://ÀB.org/P?q") == ("Àb.org", "/P")
    assert url_filter.filter_urls(df.limit(0), rules).count() == 0
    with pytest.raises(ValueError):
        url_filter.filter_urls(df, rules, max_trie_bytes=10)


def test_shared_lines_stay_in_the_last_document(spark):
    line = "This made-up footer is long enough to be compared."
    rows = [(i, f"own {i}\n  {line.upper() if i % 2 else line}\t\nshort") for i in range(5)]
    rows += [(9, None), (10, ""), (None, line), (4, rows[4][1])]
    got = line_dedup.dedup_lines(docs(spark, rows)).collect()
    kept = {(r["doc_id"], r["text"]): r["kept_lines"] for r in got}
    assert len(got) == len(rows)
    for i, text in rows[:4]:
        assert kept[i, text] == [f"own {i}", "short"]
    assert kept[rows[4]] == rows[4][1].split("\n")
    assert kept[9, None] == kept[10, ""] == [""] and kept[None, line] == [line]
    assert line_dedup.dedup_lines(docs(spark, rows[:4])).where("size(lines) > size(kept_lines)").count() == 0
    assert line_dedup.dedup_lines(docs(spark, [])).count() == 0


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(1)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n", "one", "one two", *[" ".join(rng.choice(words, 400)) for _ in range(12)]]
    texts += [t + f" end{i}" for t in texts[5:12] for i in range(4)] + [texts[6]] * 5
    prints = [plain_simhash(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    df = docs(spark, enumerate(texts))
    got = {r["doc_id"]: r for r in simhash.near_duplicates(df).collect()}
    assert [got[i]["fingerprint"] & (1 << 64) - 1 for i in range(len(texts))] == prints
    assert [got[i]["component_id"] for i in range(len(texts))] == group
    twice = df.union(df.where("doc_id = 6"))
    kept = simhash.keep_one_of_each_group(twice).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted(set(group))
    last = {g: max((len(texts[i] or ""), i) for i in range(len(texts)) if group[i] == g)[1] for g in group}
    assert sorted(r["doc_id"] for r in simhash.keep_one_of_each_group(twice, longest=True).collect()) == sorted(last.values())
    assert simhash.near_duplicates(docs(spark, [])).count() == 0
    with pytest.raises(ValueError):
        simhash.fingerprint_links(df, 3)


def test_components_follow_long_chains(spark):
    from fieldrev.llm.components import connected_components

    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {r["node"]: r["root"] for r in connected_components(links, "a", "b").collect()}
    assert roots == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_reordered_benchmark_items_are_found(spark):
    item = [f"q{i}" for i in range(30)]
    swapped = " ".join(["Intro", *item[15:], "between", *item[:15], "end"]).upper()
    rows = [(7, "Q1, q2!"), (8, "q1 q2 more"), (1, swapped), (2, " ".join(item[:10])), (3, "nothing here"), (4, None), (5, ""), (1, swapped), (None, swapped)]
    items = spark.createDataFrame([(0, " ".join(item)), (1, "q1 q2"), (2, None), (3, ""), (4, "Q1")], "item_id long, text string")
    got = decontamination.find_contamination(docs(spark, rows), items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["covered_words"]) for r in got) == [(1, 0, 30), (7, 1, 2)]
    assert decontamination.find_contamination(docs(spark, []), items).count() == 0
    assert decontamination.find_contamination(docs(spark, rows), items.limit(0)).count() == 0


def test_tiles_never_overlap():
    words = lambda text: np.array([hash(w) % 2**62 for w in text.split()], np.uint64)
    assert decontamination.tile(words("a b c d e f"), words("a b c d x d e f a b c"), 3) == 4
    assert decontamination.tile(words("a a a a"), words("a a"), 2) == 2


def plain_tiles(item, doc, least):
    """Words of ``item`` covered by marking the longest open match again and again."""
    used_item, used_doc = set(), set()
    while True:
        best = (0, 0, 0)
        for i, j in itertools.product(range(len(item)), range(len(doc))):
            n = 0
            while i + n < len(item) and j + n < len(doc) and item[i + n] == doc[j + n] and i + n not in used_item and j + n not in used_doc:
                n += 1
            best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return len(used_item)
        used_item |= set(range(i, i + n))
        used_doc |= set(range(j, j + n))


def test_tiles_match_brute_force():
    rng = np.random.default_rng(2)
    for letters, least in itertools.product([1, 2, 3, 6], [1, 2, 3, 5]):
        for _ in range(12):
            item, doc = (rng.integers(0, letters, rng.integers(1, 25)).astype(np.uint64) for _ in range(2))
            assert decontamination.tile(item, doc, least) == plain_tiles(item.tolist(), doc.tolist(), least)
    # Two texts of one word each share millions of places, but few passages.
    assert decontamination.tile(np.zeros(3000, np.uint64), np.zeros(80_000, np.uint64), 5) == 3000


def test_contamination_matches_all_pairs(spark):
    rng = np.random.default_rng(4)
    stock = "this made up phrase is in most of the texts".split()
    items = [[*stock, *rng.choice(list("abcdefgh"), n)] for n in (0, 3, 12, 30)] + [list("abc"), ["a"] * 40]
    texts = [[*rng.choice(list("abcdefgh"), 60), *stock, *items[k % 6][k % 7 :], "z"] for k in range(60)]
    texts += [list("abc"), list("abcd"), ["a"] * 30]
    want = {
        (d, i) for (d, doc), (i, item) in itertools.product(enumerate(texts), enumerate(items))
        if (item == doc if len(item) < 5 else plain_tiles(item, doc, 5) >= 0.6 * len(item))
    }
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = decontamination.find_contamination(docs(spark, [(d, " ".join(t)) for d, t in enumerate(texts)]), bench)
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == want


def plain_line_dedup(rows, min_chars=40, min_docs=5):
    key = lambda line: re.sub("[A-Z]", lambda c: c[0].lower(), line.strip(" \t\n\x0b\f\r"))
    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders.setdefault(key(line), set()).add(i)
    drop = lambda i, line: len(holders.get(key(line), ())) >= min_docs and i != max(holders[key(line)])
    return sorted((i, [line for line in (text or "").split("\n") if not drop(i, line)]) for i, text in rows)


def test_line_dedup_matches_brute_force(spark):
    rng = np.random.default_rng(6)
    lines = [f"{k} made-up line that many or few texts share, {'É' * (k % 9)}" for k in range(40)] + ["", "short", " "]
    share = 1 / np.arange(1, len(lines) + 1)
    rows = [(i, "\n".join(rng.choice(lines, rng.integers(0, 12), p=share / share.sum()))) for i in range(150)]
    rows += [(7, "\n".join(lines)), (8, None), (150, "\n".join([lines[0]] * 300))]
    clashing = docs(spark, rows).selectExpr("*", "1 places", "2 holder", "3 version", "4 part", "5 lines", "6 keeper")
    got = line_dedup.dedup_lines(clashing).collect()
    assert sorted((r["doc_id"], r["kept_lines"]) for r in got) == plain_line_dedup(rows)
    assert {r["places"] for r in got} == {1}


def test_word_spans_match_a_pattern():
    import pyarrow as pa

    texts = ["a bb\tccc", None, "", " x ", "é\x0bß", "tail", "head" * 30]
    ((_, data, offsets),) = arrow_text.text_blocks(pa.array(texts))
    starts, ends, firsts = arrow_text.word_spans(data, offsets)
    found = [data[a:b].tobytes().decode() for a, b in zip(starts, ends)]
    plain = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    assert found == sum(plain, []) and np.diff(firsts).tolist() == [len(w) for w in plain]
