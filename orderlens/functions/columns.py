"""Scalar column expressions.

Everything here is a built-in Spark expression, so it stays inside whole-stage code
generation. Time differences are taken in microseconds of elapsed time and floored, so six
hours late is -1 day (``datediff`` would say 0). Timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000

# The six customer segments in display order.
SEGMENT_ORDER = (
    "Champions",
    "Loyal Customers",
    "Potential Loyalists",
    "New Customers",
    "At Risk",
    "Lost",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Whole days of elapsed time from ``start`` to ``end``, floored (negative when late)."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def delivery_accuracy(
    estimated: str | Column = "order_estimated_delivery_date",
    delivered: str | Column = "order_delivered_customer_date",
) -> Column:
    """Days delivered ahead of the estimate; negative means late."""
    return elapsed_days(delivered, estimated)


def approval_minutes(
    purchased: str | Column = "order_purchase_timestamp",
    approved: str | Column = "order_approved_at",
) -> Column:
    """Fractional minutes from purchase to payment approval."""
    micros = F.timestamp_diff("MICROSECOND", _col(purchased), _col(approved))
    return micros.cast("double") / F.lit(float(MICROS_PER_MINUTE))


def shipping_ratio(freight: str | Column = "freight_value", price: str | Column = "price") -> Column:
    """Freight as a percentage of price, in doubles; null when the price is zero or null."""
    return F.try_divide(_col(freight).cast("double"), _col(price).cast("double")) * F.lit(100.0)


def month_key(ts: str | Column = "order_purchase_timestamp") -> Column:
    """The calendar month of a timestamp as text, ``yyyy-MM``."""
    return F.date_format(_col(ts), "yyyy-MM")


def month_label(ts: str | Column) -> Column:
    """English three-letter month and year, such as ``Jan 2017``."""
    return F.date_format(_col(ts), "MMM yyyy")


def purchase_year(ts: str | Column = "order_purchase_timestamp") -> Column:
    return F.year(_col(ts)).cast("int")


def purchase_hour(ts: str | Column = "order_purchase_timestamp") -> Column:
    return F.hour(_col(ts)).cast("int")


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null, so that missing floating-point values count as missing."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals, halves to even, on the scaled double value.

    This is scale, round to the nearest integer with ties to even, and scale back; so 2.25
    to one decimal gives 2.2 and 0.25 gives 0.2.
    """
    scale = float(10**digits)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def _signed_prefix(value: Column, prefix: str, body: Column) -> Column:
    """``prefix`` then the body, with a minus sign after the prefix for negative values."""
    return F.when(value.isNull(), F.lit(None)).otherwise(
        F.concat(F.lit(prefix), F.when(value < 0, F.lit("-")).otherwise(F.lit("")), body)
    )


def currency_text(c: str | Column, decimals: int = 0, prefix: str = "R$ ") -> Column:
    """Money as text: prefix, comma thousands separators and a fixed number of decimals.

    Whole-number labels round halves to even first (``R$ 1,234,568``); ``format_number``
    then only inserts the separators.
    """
    value = _col(c).cast("double")
    rounded = F.rint(F.abs(value)) if decimals == 0 else F.abs(value)
    return _signed_prefix(value, prefix, F.format_number(rounded, decimals))


def millions_text(c: str | Column, prefix: str = "R$") -> Column:
    """Money in millions with two decimals and an ``M`` suffix, such as ``R$1.23M``."""
    value = _col(c).cast("double")
    body = F.concat(F.format_number(F.abs(value) / F.lit(1_000_000.0), 2), F.lit("M"))
    return _signed_prefix(value, prefix, body)


def segment_label(r: str | Column = "R_Score", f: str | Column = "F_Score", m: str | Column = "M_Score") -> Column:
    """The first matching segment rule for a recency, frequency and monetary score of 1-5."""
    r, f, m = _col(r), _col(f), _col(m)
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), F.lit("Champions"))
        .when((r >= 3) & (f >= 3), F.lit("Loyal Customers"))
        .when((r >= 4) & (f <= 2), F.lit("New Customers"))
        .when((r <= 2) & (f >= 3), F.lit("At Risk"))
        .when((r <= 2) & (f <= 2), F.lit("Lost"))
        .otherwise(F.lit("Potential Loyalists"))
    )
