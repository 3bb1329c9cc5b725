"""Null filling and column selection by type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from fieldrev.sources.schemas import TICKET_TEXT_COLUMNS

UNKNOWN = "Unknown"


def columns_of_type(df: DataFrame, kind: str) -> list[str]:
    """Names of the ``numeric`` or ``string`` columns, in schema order."""
    wanted = {"numeric": NumericType, "string": StringType}[kind]
    return [f.name for f in df.schema.fields if isinstance(f.dataType, wanted)]


def fill_categories(df: DataFrame, cols: list[str] | None = None, value: str = UNKNOWN) -> DataFrame:
    """Fill the listed (default: all string) columns with ``value``."""
    cols = columns_of_type(df, "string") if cols is None else [c for c in cols if c in df.columns]
    return df.na.fill(value, cols) if cols else df


def clean_tickets(tickets: DataFrame) -> DataFrame:
    """Fill the sixteen text attributes with 'Unknown' and numbers with 0.

    Times stay null; values are otherwise unchanged (no trimming or case
    folding).  Columns that are absent are skipped.
    """
    text_cols = [c for c in TICKET_TEXT_COLUMNS if c in tickets.columns]
    out = tickets.na.fill(UNKNOWN, text_cols)
    numeric = columns_of_type(out, "numeric")
    return out.na.fill(0, numeric) if numeric else out


def remaining_nulls(df: DataFrame, allowed: list[str]) -> DataFrame:
    """One row: the null count of every column not in ``allowed``."""
    cols = [c for c in df.columns if c not in allowed]
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
