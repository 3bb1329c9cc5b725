"""Archives, packing, fingerprints, quality, licences and language scores on small made-up rows."""

import math
import os
import zlib

import pytest
from pyspark.sql import functions as F

from fieldrev.llm import license_scan, order_minhash, packing, quality, warc
from fieldrev.llm.subwords import tokenizer_file

DOCS = "doc_id long, text string, ids string, score string"
TEXTS = [None, "", "one", "a  b\n\n c", "x\u00a0 y \u2003 z", "don't <|endoftext|> stop", "é ß\t\tü ", "many words here " * 700]


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def tokenizer():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_file()


def test_archives_round_trip(spark, tmp_path):
    page = "<p>made up</p>" * 100
    rows = [(1, "http://a", page, 0), (2, None, page, 0), (3, "http://c", "short", 0), (4, "u\r\nX: 1", None, 0), (None, "n", page, 0), (5, "", "short", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int")
    assert warc.write_archives(pages, str(tmp_path / "w")) == len(rows)
    got = {r["record_id"]: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert len(got) == len(rows)
    first = got["urn:page:1"]
    assert (first["record_type"], first["refers_to"], first["payload"]) == ("revisit", "urn:page:2", None)
    assert first["payload_bytes"] == len(page) and first["payload_digest"] == got["urn:page:2"]["payload_digest"]
    assert bytes(got["urn:page:2"]["payload"]).decode() == page and bytes(got["urn:page:4"]["payload"]) == b""
    assert got["urn:page:3"]["record_type"] == got["urn:page:5"]["record_type"] == "response"
    assert warc.write_archives(pages.limit(0), str(tmp_path / "e")) == 0
    assert warc.read_archives(spark, str(tmp_path / "e")).count() == 0


def test_broken_records_raise():
    record = warc.page_record(1, "http://a", b"payload", None, "2024-01-01T00:00:00Z")
    assert warc.parse_record(record)["payload"] == b"payload"
    for broken in (record[:-1], record.replace(b"payload\r", b"pay1oad\r"), record.replace(b"WARC-Date", b"Other"), b"x"):
        with pytest.raises(ValueError):
            warc.parse_record(broken)


def test_packing_places_each_id_once(spark, tokenizer):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer)
    texts = [*TEXTS, *[f"document {i} " * (i * 7) for i in range(40)]]
    pieces = packing.pack_documents(docs(spark, texts), tokenizer, window=256, shard_docs=20).collect()
    for i, text in enumerate(texts):
        ids, at = [*plain.encode(text or "", add_special_tokens=False).ids, 0], 0
        for p in sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"]):
            part = ids[p["start"] : p["start"] + p["length"]]
            assert p["start"] == at and p["doc_tokens"] == len(ids)
            assert p["ids_crc32"] == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in part))
            at += p["length"]
        assert at == len(ids)
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == sequences.get(p["sequence_id"], 0)
        sequences[p["sequence_id"]] = p["offset"] + p["length"]
    assert all(n <= 256 and n.bit_count() == 1 for n in sequences.values())
    assert packing.pack_documents(docs(spark, []), tokenizer).count() == 0


def test_fingerprints_follow_order(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words), " ".join(words[:360] + ["new"] * 40), " ".join(reversed(words)), None, "", "one", " ".join(words)]
    df = order_minhash.add_fingerprint(docs(spark, texts), "text").cache()
    prints = {r["doc_id"]: r["fingerprint"] for r in df.collect()}
    assert {len(p) for p in prints.values()} == {order_minhash.POSITIONS * order_minhash.DIGITS}
    assert prints[0] == prints[6] and prints[3] == prints[4] != prints[5]
    near = {
        r["b"]: r["likeness"]
        for r in df.alias("a").where("doc_id = 0").crossJoin(df.select(F.col("doc_id").alias("b"), F.col("fingerprint").alias("other")))
        .select("b", order_minhash.likeness(F.col("fingerprint"), F.col("other")).alias("likeness")).collect()
    }
    assert near[6] == 1 and near[1] > 0.5 and near[2] < 0.1
    assert order_minhash.add_fingerprint(docs(spark, []), "text").count() == 0


def test_quality_network_learns_noise(spark):
    good = [f"a calm sentence number {i} about rivers and hills " * 4 for i in range(60)]
    bad = [f"BUY {i}!! NOW!! " * 12 for i in range(60)]
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120)] + [(None, 1), (3000, 0)], "doc_id long, quality int")
    net = quality.fit_quality(docs(spark, good + bad), labels)
    tests = [None, "", "another calm sentence about hills and rivers", "SELL 7!! SOON!! " * 9, "calm rivers " * 60_000 + "BUY 1!! NOW!! " * 9]
    got = docs(spark, tests).select("doc_id", quality.quality_score(spark, net).alias("score")).orderBy("doc_id").collect()
    scores = [r["score"] for r in got]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
    assert scores[2] > 0.5 > scores[3] and scores[4] < 0.5
    for left, score in (("quality is null", 0.5), ("quality = 1", 0.99)):
        # Without labels nothing is learnt; with one only, all texts get it.
        net = quality.fit_quality(docs(spark, good + bad), labels.where(left))
        got = docs(spark, tests).select(quality.quality_score(spark, net).alias("score")).collect()
        assert all(r["score"] == pytest.approx(score, abs=0.02) for r in got)


def test_licence_notices_are_placed(spark):
    lines = ["An ordinary line about licensed drivers.", "Released under the MIT License.", "", "licensed under cc by-nc 4.0"]
    model = license_scan.train([f"some plain words {i} of a text" for i in range(100)])
    df = docs(spark, ["\n".join(lines), None, "", "plain text"])
    got = [(r["doc_id"], r["paragraph"], r["family"]) for r in license_scan.scan_licenses(df, model).collect()]
    assert got == [(0, 1, "MIT"), (0, 3, "CC-BY-NC")]
    assert license_scan.scan_licenses(df.limit(0), model).count() == 0


def test_licence_notices_are_found_on_long_lines(spark):
    around = "The small tool that we wrote last summer for sorting photographs of our travels is now finished and "
    lines = [around + "released under the MIT License.", " ".join([license_scan.TEMPLATES["Apache"][1], *[around] * 3]), around * 4]
    model = license_scan.train([f"some plain words {i} of a text" for i in range(100)])
    got = [(r["doc_id"], r["family"]) for r in license_scan.scan_licenses(docs(spark, lines), model).collect()]
    assert got == [(0, "MIT"), (1, "Apache")]
    assert all(license_scan.template_likeness(x, name) < 0.6 for x in license_scan.ORDINARY for name in license_scan.FAMILIES)


def test_each_family_is_found_behind_any_number_of_words(spark, sf001):
    """The notices come from the templates; the words before them are made up."""
    around = "the small tool that we wrote last summer for sorting photographs of our travels is now finished and"
    model = license_scan.fit_licenses(spark.read.parquet(f"{sf001}/documents.parquet"))
    lines, wanted = [], []
    for family, templates in license_scan.TEMPLATES.items():
        for n in (0, 5, 17, 54, 1000):
            lines.append(" ".join([*(around.split() * 60)[:n], templates[0]]))
            wanted.append(family)
    found = {(r["doc_id"], r["family"]) for r in license_scan.scan_licenses(docs(spark, lines), model).collect()}
    assert [(i, f) for i, f in enumerate(wanted) if (i, f) not in found] == []
