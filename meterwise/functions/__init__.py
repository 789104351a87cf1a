"""Column expressions shared by the operators."""
from meterwise.functions.columns import (
    format_half_up,
    hour_floor,
    is_on_quarter_hour,
    nan_to_null,
    normalize_feeder_key,
    risk_level_for,
    risk_rank,
    weekday,
)

__all__ = [
    "format_half_up",
    "hour_floor",
    "is_on_quarter_hour",
    "nan_to_null",
    "normalize_feeder_key",
    "risk_level_for",
    "risk_rank",
    "weekday",
]
