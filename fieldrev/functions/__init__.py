"""Column builders."""

from fieldrev.functions.dates import (
    FISCAL_CUTOFF_DAY,
    days_in_month,
    duration_days,
    fiscal_month,
    inclusive_days,
    month_end,
    month_label,
    month_start,
    parse_year_month,
    period_label,
    quarter_label,
)
from fieldrev.functions.stats import (
    money_sum,
    pair_count,
    pct_difference,
    pearson,
    pearson_p_value,
    round_half_even,
)
from fieldrev.functions.text import base_ticket, format_money, format_pct

__all__ = [
    "FISCAL_CUTOFF_DAY", "base_ticket", "days_in_month", "duration_days",
    "fiscal_month", "format_money", "format_pct", "inclusive_days", "money_sum",
    "month_end", "month_label", "month_start", "pair_count", "parse_year_month",
    "pct_difference", "pearson", "pearson_p_value", "period_label",
    "quarter_label", "round_half_even",
]
