"""The wide order fact table and the report view over it.

Grain: one row per order x item x payment x review. Items, payments and reviews all join on
``order_id`` alone, so an order with 2 items, 2 payments and 2 reviews gives 8 rows and each
payment repeats once per item and review row. Reports that sum ``payment_value`` over the fact
therefore count at fact grain; ``orderlens.operators.reports.order_grain_revenue`` counts each
order's payments once.

Plan shape. The two dimension lookups run before the fan-out, at their lowest grain: products
onto the (deduplicated) items and customers onto the cleaned orders. Only then do orders, items,
payments and reviews meet, all on ``order_id``. Left outer joins with keys from the preserved side
commute, so this order gives the same rows as joining in the source order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import (
    approval_minutes,
    delivery_accuracy,
    month_key,
    purchase_hour,
    purchase_year,
    shipping_ratio,
)
from orderlens.operators.cleaning import CLEAN_PRODUCT_COLUMNS, ORDER_COLUMNS, drop_repeats
from orderlens.sources.schemas import column_names

ITEM_COLUMNS = [c for c in column_names("order_items") if c != "order_id"]
CUSTOMER_COLUMNS = [c for c in column_names("customers") if c != "customer_id"]
PAYMENT_COLUMNS = [c for c in column_names("order_payments") if c != "order_id"]
DERIVED_COLUMNS = [
    "year",
    "month_year",
    "purchase_hour",
    "delivery_accuracy",
    "approval_duration_min",
    "shipping_ratio",
]

# Column order of the stored fact table (38 columns).
FACT_COLUMNS = (
    ORDER_COLUMNS
    + ITEM_COLUMNS
    + [c for c in CLEAN_PRODUCT_COLUMNS if c != "product_id"]
    + CUSTOMER_COLUMNS
    + PAYMENT_COLUMNS
    + ["review_score"]
    + DERIVED_COLUMNS
)

# Types of the stored fact table, in column order.
FACT_SCHEMA_DDL = (
    "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
    "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
    "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz, "
    "order_item_id int, product_id string, seller_id string, shipping_limit_date timestamp_ntz, "
    "price decimal(18,2), freight_value decimal(18,2), product_category_name string, "
    "product_name_lenght int, product_description_lenght int, product_photos_qty int, "
    "product_weight_g double, product_length_cm double, product_height_cm double, product_width_cm double, "
    "product_category_name_english string, customer_unique_id string, customer_zip_code_prefix int, "
    "customer_city string, customer_state string, payment_sequential int, payment_type string, "
    "payment_installments int, payment_value decimal(18,2), review_score int, year int, month_year string, "
    "purchase_hour int, delivery_accuracy bigint, approval_duration_min double, shipping_ratio double"
)

# The fourteen report columns with their declared types.
REPORT_COLUMNS: list[tuple[str, str]] = [
    ("order_id", "string"),
    ("order_purchase_timestamp", "timestamp_ntz"),
    ("payment_value", "double"),
    ("payment_type", "string"),
    ("price", "double"),
    ("freight_value", "double"),
    ("product_weight_g", "double"),
    ("review_score", "int"),
    ("product_category_name_english", "string"),
    ("customer_unique_id", "string"),
    ("customer_city", "string"),
    ("year", "int"),
    ("month_year", "string"),
    ("purchase_hour", "int"),
]
REPORT_COLUMN_NAMES = [c for c, _ in REPORT_COLUMNS]
DEFAULT_YEARS = (2017, 2018)


def derive_fact_columns(df: DataFrame) -> DataFrame:
    """Add the purchase year, month and hour, delivery accuracy, approval minutes and
    shipping ratio."""
    return df.withColumns(
        {
            "year": purchase_year(),
            "month_year": month_key(),
            "purchase_hour": purchase_hour(),
            "delivery_accuracy": delivery_accuracy(),
            "approval_duration_min": approval_minutes(),
            "shipping_ratio": shipping_ratio(),
        }
    )


def build_order_fact(
    orders_clean: DataFrame,
    order_items: DataFrame,
    products_clean: DataFrame,
    customers: DataFrame,
    order_payments: DataFrame,
    order_reviews: DataFrame,
) -> DataFrame:
    """Join cleaned orders to items, products, customers, payments and review scores.

    Items and payments lose their whole-row repeats first; reviews keep theirs. Every join is a
    left join on equal non-null keys, so a missing side gives nulls.
    """
    items = drop_repeats(order_items).select("order_id", *ITEM_COLUMNS)
    payments = drop_repeats(order_payments).select("order_id", *PAYMENT_COLUMNS)
    reviews = order_reviews.select("order_id", "review_score")

    item_rows = items.join(products_clean, "product_id", "left")
    order_rows = orders_clean.select(*ORDER_COLUMNS).join(
        customers.select("customer_id", *CUSTOMER_COLUMNS), "customer_id", "left"
    )
    # All joins by order share one shuffle of each side. Finding the orders without items apart would
    # read and shuffle orders, items and customers again, and then the wide rows once more.
    fact = (
        order_rows.join(item_rows, "order_id", "left")
        .join(payments, "order_id", "left")
        .join(reviews, "order_id", "left")
    )
    return derive_fact_columns(fact).select(*FACT_COLUMNS)


def report_view(fact: DataFrame) -> DataFrame:
    """The fourteen report columns of a stored fact table, with declared types.

    Columns absent from ``fact`` are skipped, except year, month and hour, which are derived
    from the purchase time when absent; stored values are kept. Casts are ANSI casts, so
    non-numeric text in a numeric column fails the job.
    """
    present = set(fact.columns)
    derivable = {"year": purchase_year, "month_year": month_key, "purchase_hour": purchase_hour}
    ts = F.col("order_purchase_timestamp").cast("timestamp_ntz")
    cols = []
    for name, dtype in REPORT_COLUMNS:
        if name in present:
            cols.append(F.col(name).cast(dtype).alias(name))
        elif name in derivable and "order_purchase_timestamp" in present:
            cols.append(derivable[name](ts).alias(name))
    return fact.select(*cols)


def fact_selection(
    view: DataFrame,
    years: tuple[int, ...] | list[int] | None = DEFAULT_YEARS,
    categories: tuple[str, ...] | list[str] | None = (),
) -> DataFrame:
    """Report rows with purchase year in ``years`` (empty: all years) and, when ``categories``
    is not empty, English category in it (exact text; null categories drop)."""
    out = view
    if years:
        out = out.where(F.col("year").isin([int(y) for y in years]))
    if categories:
        out = out.where(F.col("product_category_name_english").isin(list(categories)))
    return out
