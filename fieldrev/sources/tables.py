"""Readers and writers.

Parquet is the storage format between jobs: it keeps types, supports
predicate pushdown and column pruning, and is splittable.  CSV readers and
writers exist for exchanging files with spreadsheet users.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampNTZType, TimestampType

from fieldrev.sources.csv_records import csv_records, parse_cells
from fieldrev.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table of ``data_dir`` with its declared schema."""
    schema = TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    timestamp_format: str | None = None,
    null_values: list[str] | None = None,
    date_format: str | None = None,
) -> DataFrame:
    """Read headed CSV files, many tasks sharing a large one.

    With ``schema`` columns are found by header name, in any order, and cast;
    a column that the header lacks raises an error, and so does a value that
    doesn't fit its type.  Without it every column is read as text (no type
    guessing, so ids stay strings).  Times and dates follow
    ``timestamp_format`` and ``date_format``, such as ``dd/MM/yyyy HH:mm``, if
    given.  ``null_values`` lists extra tokens read as missing; only empty
    cells are missing by default.  Quoted cells may hold quotes and line
    breaks.
    """
    names, records = csv_records(spark, path)
    if schema is None:
        schema = StructType([StructField(name, StringType()) for name in names])
    elif isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    missing = [name for name in schema.names if name not in names]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    cells = records.select(parse_cells(F.col("record"), names).alias("cells"))
    cols = []
    for field in schema.fields:
        value = F.col(f"cells._{names.index(field.name)}")
        if null_values:
            value = F.when(~value.isin(null_values), value)
        if timestamp_format and isinstance(field.dataType, (TimestampType, TimestampNTZType)):
            value = F.to_timestamp_ntz(value, F.lit(timestamp_format))
        elif date_format and isinstance(field.dataType, DateType):
            value = F.to_date(value, date_format)
        cols.append(value.cast(field.dataType).alias(field.name))
    return cells.select(cols)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet, replacing any earlier output at ``path``.

    Overwrite makes a rerun after a stop produce the same table.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as headed CSV, replacing any earlier output.  White space around texts is kept."""
    spaces = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    df.write.mode("overwrite").options(header="true", escape='"', **spaces).csv(path)
    return path


def write_key_list(df: DataFrame, column: str, path: str) -> str:
    """Write one column as a headed one-column CSV list."""
    return write_csv(df.select(column), path)
