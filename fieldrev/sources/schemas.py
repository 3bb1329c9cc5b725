"""Declared schemas of the four raw tables.

Reading with a declared schema keeps ids as text (a dotted ticket id must
never become a number) and times as wall-clock ``timestamp_ntz``.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


S, TS = StringType(), TimestampNTZType()

FIELD_TICKETS = _struct(
    ("ticket_id", S), ("geounit", S), ("country", S), ("job_group", S),
    ("job_type", S), ("activity_id", S), ("booking_status", S), ("well_name", S),
    ("rig_name", S), ("rig_type", S), ("well_type", S), ("well_environment", S),
    ("billing_account", S), ("ticket_status", S), ("rig_environment", S),
    ("well_geometry", S), ("start_ts", TS), ("end_ts", TS), ("net_value", DoubleType()),
)

JOURNAL_INTERVALS = _struct(
    ("entry_id", LongType()), ("activity_id", S), ("geounit", S),
    ("start_ts", TS), ("end_ts", TS), ("logged_at", TS),
)

LEDGER_LINES = _struct(
    ("posting_id", LongType()), ("month_date", DateType()), ("geounit", S),
    ("sub_business_line", S), ("account_category", S), ("gl_account", S),
    ("country", S), ("customer_account", S), ("profit_center", S),
    ("ticket_number", S), ("revenue", DoubleType()),
)

CELL_CAPACITY = _struct(
    ("geounit", S), ("year_month", S), ("cell_months", DoubleType()), ("unit_code", S),
)

TABLES = {
    "field_tickets": FIELD_TICKETS,
    "journal_intervals": JOURNAL_INTERVALS,
    "ledger_lines": LEDGER_LINES,
    "cell_capacity": CELL_CAPACITY,
}

# The sixteen text attributes of a ticket line, in the order the cleaning
# step fills them.
TICKET_TEXT_COLUMNS = [
    "geounit", "country", "job_group", "job_type", "activity_id",
    "booking_status", "ticket_id", "well_name", "rig_name", "rig_type",
    "well_type", "well_environment", "billing_account", "ticket_status",
    "rig_environment", "well_geometry",
]
