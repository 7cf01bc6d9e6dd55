"""Checks between tables: the keys that joins rely on, and payments against items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.cleaning import drop_repeats
from orderlens.operators.profiling import union_all

MONEY = "decimal(18,2)"
# Referring table, key column, table that the key names; the column has one name in both.
REFERENCES = (
    ("order_headers", "customer_id", "customers"),
    ("order_items", "order_id", "order_headers"),
    ("order_payments", "order_id", "order_headers"),
    ("order_reviews", "order_id", "order_headers"),
    ("order_items", "product_id", "products"),
    ("order_items", "seller_id", "sellers"),
    ("products", "product_category_name", "category_translation"),
)


def reference_check(table: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """One row on the references from ``table`` to ``parent``: rows, null keys, keys that the
    parent lacks (counted by row), and keys that differing parent rows share.

    Both sides are reduced to one row a key before they meet, so a key that a large share of
    the rows hold costs no more than others.
    """
    used = table.groupBy(column).agg(F.count("*").alias("used"))
    known = parent.where(F.col(column).isNotNull()).distinct().groupBy(column).agg(F.count("*").alias("versions"))

    def total(rows):
        return F.coalesce(F.sum(rows), F.lit(0)).cast("bigint")

    key = F.col(column)
    return used.join(known, column, "full").agg(
        total("used").alias("row_count"),
        total(F.when(key.isNull(), F.col("used"))).alias("null_rows"),
        total(F.when(key.isNotNull() & F.col("versions").isNull(), F.col("used"))).alias("orphan_rows"),
        F.count_if(F.col("versions") > 1).cast("bigint").alias("ambiguous_keys"),
    )


def key_integrity_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """``reference_check`` of every reference between the raw tables, one row each."""
    return union_all(
        [
            reference_check(tables[table], tables[parent], column).select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(parent).alias("parent_table"),
                "row_count",
                "null_rows",
                "orphan_rows",
                "ambiguous_keys",
            )
            for table, column, parent in REFERENCES
        ]
    )


def payment_reconciliation(orders_clean: DataFrame, order_items: DataFrame, order_payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from the price and freight of their items, by a cent or more.

    Repeated rows count once and a missing side is 0. Items and payments are stacked and summed
    by order, so neither multiplies the other's rows.
    """
    zero = F.lit(0).cast(MONEY)
    sold = drop_repeats(order_items).select(
        "order_id", (F.col("price") + F.col("freight_value")).alias("item"), zero.alias("paid")
    )
    paid = drop_repeats(order_payments).select("order_id", zero.alias("item"), F.col("payment_value").alias("paid"))
    totals = sold.unionByName(paid).groupBy("order_id").agg(
        F.coalesce(F.sum("item"), zero).alias("item_total"), F.coalesce(F.sum("paid"), zero).alias("paid_total")
    )
    difference = F.col("paid_total") - F.col("item_total")
    return (
        totals.where(difference != 0)
        .join(orders_clean.select("order_id"), "order_id", "left_semi")
        .select(
            "order_id",
            F.col("item_total").cast("double"),
            F.col("paid_total").cast("double"),
            difference.cast("double").alias("difference"),
        )
    )
