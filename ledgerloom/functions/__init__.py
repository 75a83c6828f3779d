"""Column -> Column cleaning functions."""

from ledgerloom.functions.cleaning import (
    amount_overflows,
    amount_stored,
    amount_value,
    clean_code,
    clean_text,
    coerce_plan,
    metric,
    month_to_date,
    na_tokens_to_null,
    nan_to_null,
    parse_date,
    parse_decimal,
    parse_int,
    repair_code,
    safe_name,
    split_period,
    strip,
)

__all__ = [
    "amount_overflows", "amount_stored", "amount_value", "clean_code", "clean_text",
    "coerce_plan", "metric", "month_to_date", "na_tokens_to_null", "nan_to_null",
    "parse_date", "parse_decimal", "parse_int", "repair_code", "safe_name",
    "split_period", "strip",
]
