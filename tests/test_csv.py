"""CSV files keep their text, follow a date format and must have the wanted columns."""

import datetime

import pytest
from pyspark.sql.types import StructType

from fieldrev.sources.tables import read_csv, write_csv


def test_round_trip_keeps_quotes_and_line_breaks(spark, tmp_path):
    rows = [("1", 'a "q" b, c'), ("2", "two\nlines"), ("3", "back\\slash"), ("4", None), ("5", " outer\t"), ("6", "NA"), ("7", "é, ü")]
    path = write_csv(spark.createDataFrame(rows, "id string, note string"), str(tmp_path / "t"))
    assert sorted(map(tuple, read_csv(spark, path).collect())) == rows


def test_dates_follow_the_format(spark, tmp_path):
    path = write_csv(spark.createDataFrame([(1, "25/11/2022 10:30"), (2, None)], "id int, start string"), str(tmp_path / "d"))
    got = read_csv(spark, path, StructType.fromDDL("start timestamp_ntz"), "dd/MM/yyyy HH:mm").collect()
    assert {r["start"] for r in got} == {datetime.datetime(2022, 11, 25, 10, 30), None}
    with pytest.raises(ValueError, match="other"):
        read_csv(spark, path, StructType.fromDDL("start string, other int"))
