"""CSV files cut into records in parallel, also within one large file.

Spark can split a text file between tasks, but a quoted cell may hold line
breaks, so a line isn't always a record.  Whether a line starts inside a
quoted cell depends on the number of quotes before it.  They are counted per
block first; each task then joins the lines of its blocks.  Only a record
that lies across a block's end is put together from pieces afterwards.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldrev.session import checkpoint_dir

#: What a part holds: a whole record, its start, its end, or lines from its middle.
WHOLE, START, END, MIDDLE = range(4)
_PARTS = "record string, file string, block long, part int"


def _text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines with the file and the block (start of the task's share of the file) that they are in."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")
    )


def _join_lines(header: str):
    """A function that turns the lines of whole blocks into records, without the header of each file."""

    def rows(lines: pa.Array, offsets: np.ndarray, file: str, block: int, parts: np.ndarray) -> pa.RecordBatch:
        records = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), lines), "\n")
        n = len(records)
        columns = [records, pa.repeat(pa.scalar(file), n), pa.repeat(pa.scalar(block, pa.int64()), n), pa.array(parts, pa.int32())]
        return pa.RecordBatch.from_arrays(columns, ["record", "file", "block", "part"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, held, inside, first = None, None, False, True
        for batch in batches:
            places = batch["place"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(places)) + 1), len(places)] if len(places) else [0]
            for low, high in zip(cuts, cuts[1:]):
                lines = batch["value"].slice(low, high - low)
                if here is None or here[0] != places[low]:
                    if here and len(held):
                        yield rows(held, np.array([0, len(held)]), *here[1:], np.array([MIDDLE if inside else START]))
                    here = places[low], batch["file"][low].as_py(), batch["block"][low].as_py()
                    held, inside, first = lines.slice(0, 0), batch["inside"][low].as_py(), True
                lines = pa.concat_arrays([held, lines])
                quotes = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)
                ends = np.flatnonzero((np.cumsum(quotes) + inside) % 2 == 0) + 1
                if not len(ends):
                    held = lines
                    continue
                parts = np.full(len(ends), WHOLE)
                parts[0] = END if inside else WHOLE
                found = rows(lines.slice(0, ends[-1]), np.array([0, *ends]), *here[1:], parts)
                if first and here[2] == 0:
                    if found["record"][0].as_py() != header:
                        raise ValueError(f"{here[1]} has another header than the first file")
                    found = found.slice(1)
                yield found
                held, inside, first = lines.slice(ends[-1]), False, False
        if here and len(held):
            yield rows(held, np.array([0, len(held)]), *here[1:], np.array([MIDDLE if inside else START]))

    return join


def csv_records(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """The column names, and one row per record with its text in ``record``.

    All files under ``path`` must start with the same header line.  Line
    breaks may be LF or CRLF.  Empty lines between records are left out.  The
    quote counts are one small row for each block of a file.
    """
    lines = _text_lines(spark, path)
    head = lines.first()
    if head is None:
        raise ValueError(f"{path} has no header")
    header = head["value"]
    windows_breaks = header.endswith("\r")
    names = next(csv.reader([header.removesuffix("\r").removeprefix("\ufeff")]))

    quotes = F.char_length("value") - F.char_length(F.replace("value", F.lit('"')))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes"))
    before = F.coalesce(F.sum("quotes").over(earlier), F.lit(0))
    blocks = blocks.select(
        "file", "block", (before % 2 == 1).alias("inside"), ((before + F.col("quotes")) % 2 == 1).alias("cut")
    )
    checkpoint_dir(spark, local_fallback=True)
    blocks = blocks.checkpoint()

    # A block that was cut elsewhere since the count has no row; reading on would garble its records.
    known = F.when(F.col("inside").isNull(), F.raise_error(F.lit("the files were split anew; read them again")))
    placed = lines.join(F.broadcast(blocks), ["file", "block"], "left").select(
        "value", "file", "block", known.otherwise(F.col("inside")).alias("inside"), "cut", F.xxhash64("file", "block").alias("place")
    )
    join = _join_lines(header)
    records = placed.drop("cut").mapInArrow(join, _PARTS).where(F.col("part") == WHOLE).select("record")
    if not blocks.where("cut").isEmpty():
        parts = placed.where("inside or cut").drop("cut").mapInArrow(join, _PARTS).where(F.col("part") != WHOLE)
        records = records.unionByName(_put_together(parts))
    if windows_breaks:
        records = records.select(F.regexp_replace("record", r"\r\z", "").alias("record"))
    return names, records.where("record != ''")


def _put_together(parts: DataFrame) -> DataFrame:
    """Records from the parts that block ends have cut them into: at most two parts for each block."""
    # A block's end of an earlier record comes before its start of the next one.
    order = F.when(F.col("part") == START, 1).otherwise(0)
    number = F.count_if(F.col("part") == START).over(Window.partitionBy("file").orderBy("block", order))
    pieces = F.array_sort(F.collect_list(F.struct("block", order.alias("order"), "record")))
    grouped = parts.withColumn("number", number).groupBy("file", "number").agg(pieces.alias("pieces"))
    return grouped.select(F.array_join(F.transform("pieces", lambda p: p["record"]), "\n").alias("record"))


def parse_cells(record: Column, names: list[str]) -> Column:
    """The cells of a record as a struct of texts; a wrong number of cells is an error.

    Fields are called ``_0``, ``_1`` and so on, as headers may repeat names.
    """
    cells = ", ".join(f"_{i} string" for i in range(len(names)))
    return F.from_csv(record, F.lit(cells), {"escape": '"', "mode": "FAILFAST", "multiLine": "true", "maxCharsPerColumn": "-1"})
