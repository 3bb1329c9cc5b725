"""Reference SQL that states what a query returns, for testing the Spark jobs.

Each ``sql/NAME.sql`` file is a plain SQL statement over the raw tables,
registered as views under their table names.  A file may embed another
query's statement as ``{other_name}``; :func:`reference_sql` expands those
placeholders.  The statements are written to be obviously correct rather
than fast (row-by-row chains, windows over whole partitions).
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
_PLACEHOLDER = re.compile(r"\{([a-z_0-9]+)\}")


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The statement for ``name`` with embedded statements expanded."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    body = "\n".join(lines).strip().rstrip(";")
    return _PLACEHOLDER.sub(lambda m: reference_sql(m.group(1)), body)
