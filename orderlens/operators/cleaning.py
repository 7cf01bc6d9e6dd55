"""Cleaning the raw order and product tables.

* ``clean_orders``: delivered orders (status exactly ``delivered``) with a delivery date, a
  missing approval time filled with the purchase time, whole-row repeats removed.
* ``clean_products``: the English category from the lookup, ``unknown`` where the category is
  missing or untranslated, products without a weight dropped.
* ``drop_repeats``: whole-row deduplication with null equal to null. Spark plans it as a
  hash aggregate with a map-side partial step, so a row repeated very many times collapses
  before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.schemas import column_names

ORDER_COLUMNS = column_names("order_headers")
PRODUCT_COLUMNS = column_names("products")
CLEAN_PRODUCT_COLUMNS = PRODUCT_COLUMNS + ["product_category_name_english"]
UNKNOWN_CATEGORY = "unknown"


def drop_repeats(df: DataFrame) -> DataFrame:
    """Remove whole-row repeats, keeping one copy; nulls compare equal."""
    return df.dropDuplicates()


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Orders with status exactly ``delivered`` and a delivery date, approvals filled.

    This is the cleaned orders table before its repeats are removed.
    """
    return orders.where(
        (F.col("order_status") == F.lit("delivered"))
        & F.col("order_delivered_customer_date").isNotNull()
    ).select(
        *[
            F.coalesce("order_approved_at", "order_purchase_timestamp").alias(c)
            if c == "order_approved_at"
            else F.col(c)
            for c in ORDER_COLUMNS
        ]
    )


def clean_orders(orders: DataFrame) -> DataFrame:
    """The cleaned orders table: delivered, dated, approval filled, repeats removed."""
    return drop_repeats(delivered_orders(orders))


def translate_categories(products: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``product_category_name_english`` by exact match; ``unknown`` when there is none.

    The lookup is one row per source category. Spark broadcasts it when its estimated size is
    under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles both sides otherwise, so no
    unchecked broadcast is forced here.
    """
    lookup = lookup.select("product_category_name", "product_category_name_english")
    joined = products.join(lookup, "product_category_name", "left")
    return joined.withColumn(
        "product_category_name_english",
        F.coalesce(F.col("product_category_name_english"), F.lit(UNKNOWN_CATEGORY)),
    )


def clean_products(products: DataFrame, lookup: DataFrame) -> DataFrame:
    """The cleaned products table: translated, ``unknown`` filled, weightless products dropped."""
    kept = products.select(*PRODUCT_COLUMNS).where(F.col("product_weight_g").isNotNull())
    return translate_categories(kept, lookup).select(*CLEAN_PRODUCT_COLUMNS)
