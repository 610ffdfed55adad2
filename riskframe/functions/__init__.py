"""Column-level functions: text parsing, calendar parts, rates and formatting.

All are built from Spark's native expressions, so they run inside whole-stage codegen.
"""

from riskframe.functions.calendar import calendar_parts, week_start
from riskframe.functions.stats import format_decimal, pearson, safe_rate
from riskframe.functions.text import (
    FRAUD_REASONS,
    is_number_text,
    normalize_reason,
    parse_flag,
    parse_number,
    parse_timestamp,
    reason_is_fraud,
    trim_text,
)

__all__ = [
    "FRAUD_REASONS",
    "calendar_parts",
    "format_decimal",
    "is_number_text",
    "normalize_reason",
    "parse_flag",
    "parse_number",
    "parse_timestamp",
    "pearson",
    "reason_is_fraud",
    "safe_rate",
    "trim_text",
    "week_start",
]
