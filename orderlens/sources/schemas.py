"""Declared schemas of the eight raw order-system tables.

Only the columns the jobs use are declared. Readers bind them by name and cast them to these
types; any other column passes through unchanged. Money is ``decimal(18,2)`` so that sums are
exact to the cent and independent of partitioning; timestamps carry no zone.
"""

from __future__ import annotations

MONEY = "decimal(18,2)"
TS = "timestamp_ntz"

# Required columns of each raw table, in their usual stored order, with the declared type.
RAW_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "order_headers": [
        ("order_id", "string"),
        ("customer_id", "string"),
        ("order_status", "string"),
        ("order_purchase_timestamp", TS),
        ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS),
        ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ],
    "order_items": [
        ("order_id", "string"),
        ("order_item_id", "int"),
        ("product_id", "string"),
        ("seller_id", "string"),
        ("shipping_limit_date", TS),
        ("price", MONEY),
        ("freight_value", MONEY),
    ],
    "order_payments": [
        ("order_id", "string"),
        ("payment_sequential", "int"),
        ("payment_type", "string"),
        ("payment_installments", "int"),
        ("payment_value", MONEY),
    ],
    "order_reviews": [
        ("review_id", "string"),
        ("order_id", "string"),
        ("review_score", "int"),
        ("review_comment_title", "string"),
        ("review_comment_message", "string"),
        ("review_creation_date", TS),
        ("review_answer_timestamp", TS),
    ],
    "customers": [
        ("customer_id", "string"),
        ("customer_unique_id", "string"),
        ("customer_zip_code_prefix", "int"),
        ("customer_city", "string"),
        ("customer_state", "string"),
    ],
    "products": [
        ("product_id", "string"),
        ("product_category_name", "string"),
        ("product_name_lenght", "int"),
        ("product_description_lenght", "int"),
        ("product_photos_qty", "int"),
        ("product_weight_g", "double"),
        ("product_length_cm", "double"),
        ("product_height_cm", "double"),
        ("product_width_cm", "double"),
    ],
    "sellers": [
        ("seller_id", "string"),
        ("seller_zip_code_prefix", "int"),
        ("seller_city", "string"),
        ("seller_state", "string"),
    ],
    "category_translation": [
        ("product_category_name", "string"),
        ("product_category_name_english", "string"),
    ],
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)


def column_names(table: str) -> list[str]:
    return [name for name, _ in RAW_SCHEMAS[table]]
