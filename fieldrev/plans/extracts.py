"""Importing the raw CSV extracts, the first step of all work on them."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from fieldrev.sources import write_table
from fieldrev.sources.schemas import TABLES
from fieldrev.sources.tables import read_csv, table_path


def import_extracts(
    spark: SparkSession,
    csv_dir: str,
    out_dir: str,
    timestamp_format: str = "dd/MM/yyyy HH:mm:ss.SSSSSS",
    date_format: str = "dd/MM/yyyy",
) -> dict[str, str]:
    """Turn the CSV extracts in ``csv_dir`` into typed tables that every other job can read from ``out_dir``.

    Tickets, journal, ledger and capacity are expected as ``NAME.csv``, each a
    file or a folder of files.  Columns are found by header name.  A missing
    column, or a time or number that doesn't fit, stops the import.  Returns
    the path of each table.
    """
    return {
        name: write_table(
            read_csv(spark, os.path.join(csv_dir, f"{name}.csv"), schema, timestamp_format, date_format=date_format),
            table_path(out_dir, name),
        )
        for name, schema in TABLES.items()
    }
