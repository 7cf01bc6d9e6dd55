"""Column expressions shared by the operators; all are built-in Spark functions."""

from orderlens.functions.columns import (
    approval_minutes,
    currency_text,
    delivery_accuracy,
    elapsed_days,
    millions_text,
    month_key,
    month_label,
    nan_to_null,
    purchase_hour,
    purchase_year,
    round_half_even,
    segment_label,
    shipping_ratio,
)

__all__ = [
    "approval_minutes",
    "currency_text",
    "delivery_accuracy",
    "elapsed_days",
    "millions_text",
    "month_key",
    "month_label",
    "nan_to_null",
    "purchase_hour",
    "purchase_year",
    "round_half_even",
    "segment_label",
    "shipping_ratio",
]
