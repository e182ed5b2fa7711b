"""Column-level building blocks: keys, conversions, calendar helpers."""

from fleetlens.functions.columns import (
    SURROGATE_NULL,
    corrected_power,
    is_missing,
    kw_to_mw,
    nan_to_null,
    null_if,
    period_start,
    surrogate_key,
    theoretical_power,
    trim_ws,
    utc_date,
    utc_key_text,
)

__all__ = [
    "SURROGATE_NULL", "corrected_power", "is_missing", "kw_to_mw", "nan_to_null", "null_if",
    "period_start", "surrogate_key", "theoretical_power", "trim_ws", "utc_date", "utc_key_text",
]
