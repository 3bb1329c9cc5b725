"""Text Column builders: ticket keys and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_ticket(c) -> Column:
    """The base ticket: the text before the second dot.

    An id with fewer than two dots is its own base (``abc`` stays ``abc``,
    ``a..b`` gives ``a.``).  Ledger numbers and field ticket ids match when
    their bases are equal.
    """
    return F.substring_index(_col(c), ".", 2)


def format_money(c) -> Column:
    """Dollar label such as ``$1,234.50``; negatives read ``-$12.00``."""
    c = _col(c)
    text = F.format_number(F.abs(c), 2)
    return F.when(c < 0, F.concat(F.lit("-$"), text)).otherwise(F.concat(F.lit("$"), text))


def format_pct(c) -> Column:
    """Percentage label with two decimals, such as ``12.34%``."""
    return F.format_string("%.2f%%", _col(c))
