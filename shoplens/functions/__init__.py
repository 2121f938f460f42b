"""Column expressions shared by the operators."""

from shoplens.functions.columns import (
    cents,
    decimals,
    day_start,
    month_start,
    ntz,
    percent,
    rounded_int,
    significant,
    whole_days,
    whole_months,
)

__all__ = [
    "cents",
    "decimals",
    "day_start",
    "month_start",
    "ntz",
    "percent",
    "rounded_int",
    "significant",
    "whole_days",
    "whole_months",
]
