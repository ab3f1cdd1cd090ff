"""Column expressions shared by every rule, profile and report.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; nothing here runs Python per row.
"""

from tidemark.functions.banking import (
    AMOUNT_HIGH,
    AMOUNT_MEDIUM,
    VALID_TYPES,
    amount_category,
    direction,
    is_valid_type,
    net_amount,
)
from tidemark.functions.dates import month_start, parse_date
from tidemark.functions.numbers import (
    add_totals,
    is_plain_decimal,
    money_avg,
    money_sum,
    money_total,
    parse_decimal,
    parse_number,
    total_value,
)
from tidemark.functions.text import is_blank, not_blank

__all__ = [
    "AMOUNT_HIGH",
    "AMOUNT_MEDIUM",
    "VALID_TYPES",
    "add_totals",
    "amount_category",
    "direction",
    "is_blank",
    "is_plain_decimal",
    "is_valid_type",
    "money_avg",
    "money_sum",
    "money_total",
    "month_start",
    "net_amount",
    "not_blank",
    "parse_date",
    "parse_decimal",
    "parse_number",
    "total_value",
]
