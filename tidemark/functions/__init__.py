"""Column expressions used across the operators (all built-in Spark functions)."""

from tidemark.functions.parsing import (
    AMOUNT_TYPE,
    clean_text,
    email_key,
    month_index,
    month_label,
    parse_amount,
    parse_date,
    utc_day,
)

__all__ = [
    "AMOUNT_TYPE",
    "clean_text",
    "email_key",
    "month_index",
    "month_label",
    "parse_amount",
    "parse_date",
    "utc_day",
]
