"""Records survive wherever a file is split between tasks; all texts here are made up for the test."""

import csv
import datetime as dt
import io
import random

import pytest

from fieldrev.sources.tables import read_csv

PIECES = ["a", "é", "日本", '"', '""', ",", "\n", "\n\n", "\\", "\\n", " ", "\t", "'", "NA", "007", "#", "-"]


@pytest.fixture(params=[64, 300, 1 << 27])
def block_bytes(spark, request):
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    spark.conf.set("spark.sql.files.openCostInBytes", 1)
    yield request.param
    for key, value in old.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("line_break", ["\n", "\r\n"])
def test_every_text_survives(spark, tmp_path, block_bytes, line_break):
    rng = random.Random(block_bytes)
    header, rows = ["note", "id", "other"], []
    for part in range(3):
        text = io.StringIO()
        out = csv.writer(text, lineterminator=line_break)
        out.writerow(header)
        for i in range(60):
            row = ["".join(rng.choices(PIECES, k=rng.choice([0, 1, 3, 8]))), f"{part}-{i:03d}", rng.choice(["", "x" * 200, "a\nb"])]
            rows.append(tuple(cell or None for cell in row))
            out.writerow(row)
        (tmp_path / f"{part}.csv").write_bytes(text.getvalue().encode())
    df = read_csv(spark, str(tmp_path), "id string, note string")
    assert df.rdd.getNumPartitions() > 1 or block_bytes > 300
    assert sorted(map(tuple, df.collect()), key=str) == sorted([(i, note) for note, i, _ in rows], key=str)


def test_wrong_files_fail(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,at,day\n1,25/11/2022 10:30,25/11/2022\n2,,\n')
    times = {"timestamp_format": "dd/MM/yyyy HH:mm", "date_format": "dd/MM/yyyy"}
    got = read_csv(spark, str(tmp_path), "day date, at timestamp_ntz, id int", **times).orderBy("id").collect()
    assert [tuple(r) for r in got] == [(dt.date(2022, 11, 25), dt.datetime(2022, 11, 25, 10, 30), 1), (None, None, 2)]
    with pytest.raises(ValueError, match="price"):
        read_csv(spark, str(tmp_path), "id int, price double")
    for wrong in ("yyyy-MM-dd HH:mm", "MM/dd/yyyy HH:mm"):
        with pytest.raises(Exception, match="25/11/2022"):
            read_csv(spark, str(tmp_path), "at timestamp_ntz", timestamp_format=wrong).collect()
    (tmp_path / "b.csv").write_text("at,id,day\n")
    with pytest.raises(Exception, match="another header"):
        read_csv(spark, str(tmp_path)).collect()
    (tmp_path / "b.csv").write_text("id,at,day\n1,\n")
    with pytest.raises(Exception):
        read_csv(spark, str(tmp_path)).collect()
