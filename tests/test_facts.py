"""Cleaning, the fact table's grain and its joins, on hand-built rows."""

from datetime import datetime

from pyspark.sql import functions as F

from orderlens.operators import cleaning, facts
from orderlens.sources.tables import conform

T = datetime(2017, 5, 1, 10)
D = datetime(2017, 5, 5, 10)
E = datetime(2017, 5, 20)


def _tables(spark, orders, items, payments, reviews, customers, products, lookup):
    def df(rows, table, ddl):
        return conform(spark.createDataFrame(rows, ddl), table)

    return {
        "order_headers": df(
            orders,
            "order_headers",
            "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
            "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
            "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz",
        ),
        "order_items": df(
            items,
            "order_items",
            "order_id string, order_item_id int, product_id string, seller_id string, "
            "shipping_limit_date timestamp_ntz, price double, freight_value double",
        ),
        "order_payments": df(
            payments,
            "order_payments",
            "order_id string, payment_sequential int, payment_type string, payment_installments int, "
            "payment_value double",
        ),
        "order_reviews": df(
            reviews,
            "order_reviews",
            "review_id string, order_id string, review_score int, review_comment_title string, "
            "review_comment_message string, review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz",
        ),
        "customers": df(
            customers,
            "customers",
            "customer_id string, customer_unique_id string, customer_zip_code_prefix int, customer_city string, "
            "customer_state string",
        ),
        "products": df(
            products,
            "products",
            "product_id string, product_category_name string, product_name_lenght int, "
            "product_description_lenght int, product_photos_qty int, product_weight_g double, "
            "product_length_cm double, product_height_cm double, product_width_cm double",
        ),
        "category_translation": df(
            lookup, "category_translation", "product_category_name string, product_category_name_english string"
        ),
    }


def _fact(t):
    return facts.build_order_fact(
        cleaning.clean_orders(t["order_headers"]),
        t["order_items"],
        cleaning.clean_products(t["products"], t["category_translation"]),
        t["customers"],
        t["order_payments"],
        t["order_reviews"],
    )


def _product(pid, cat, weight=100.0):
    return (pid, cat, 10, 100, 1, weight, 1.0, 1.0, 1.0)


def test_fan_out_and_grains(spark):
    t = _tables(
        spark,
        [("o1", "c1", "delivered", T, None, T, D, E)],
        [("o1", 1, "p1", "s1", T, 50.0, 5.0), ("o1", 2, "p1", "s1", T, 50.0, 5.0)],
        [("o1", 1, "credit_card", 1, 60.0), ("o1", 2, "voucher", 1, 40.0)],
        [("r1", "o1", 5, None, None, E, E), ("r2", "o1", 4, None, None, E, E)],
        [("c1", "u1", 1000, "city", "ST")],
        [_product("p1", "cama")],
        [("cama", "bed")],
    )
    fact = _fact(t)
    assert fact.count() == 8
    assert fact.agg(F.sum("payment_value")).first()[0] == 400
    assert fact.columns == facts.FACT_COLUMNS
    row = fact.first()
    assert row["approval_duration_min"] == 0.0 and row["order_approved_at"] == T


def test_category_gaps_and_cleaning(spark):
    t = _tables(
        spark,
        [
            ("o1", "c1", "delivered", T, T, T, D, E),
            ("o1", "c1", "delivered", T, T, T, D, E),
            ("o2", "c1", "Delivered", T, T, T, D, E),
            ("o3", "c1", "delivered ", T, T, T, D, E),
            ("o4", "c1", "delivered", T, T, T, None, E),
        ],
        [
            ("o1", 1, "p_null", "s", T, 1.0, 1.0),
            ("o1", 2, "p_untranslated", "s", T, 1.0, 1.0),
            ("o1", 3, "p_noweight", "s", T, 0.0, 1.0),
        ],
        [],
        [],
        [],
        [_product("p_null", None), _product("p_untranslated", "xyz"), _product("p_noweight", "cama", None)],
        [("cama", "bed")],
    )
    assert cleaning.clean_orders(t["order_headers"]).count() == 1
    cats = sorted(
        (r["product_id"], r["product_category_name_english"], r["shipping_ratio"])
        for r in _fact(t).collect()
    )
    assert cats == [("p_noweight", None, None), ("p_null", "unknown", 100.0), ("p_untranslated", "unknown", 100.0)]


def test_hot_order_and_hot_product_paths_equal_plain_joins(spark):
    orders = [("big", "c1", "delivered", T, T, T, D, E)] + [
        (f"o{i}", f"c{i % 5}", "delivered", T, None, T, D, E) for i in range(150)
    ]
    items = [("big", i, "p_hot", "s", T, 10.0, 1.0) for i in range(1, 41)] + [
        (f"o{i}", 1, "p_hot" if i % 2 else f"p{i % 7}", "s", T, 5.0, 2.0) for i in range(150)
    ]
    payments = [("big", 1, "voucher", 1, 30.0), ("big", 2, "credit_card", 3, 370.0)] + [
        (f"o{i}", 1, "credit_card", 1, 7.0) for i in range(0, 150, 3)
    ]
    reviews = [("rb", "big", 4, None, None, E, E)] + [(f"r{i}", f"o{i}", 5, None, None, E, E) for i in range(0, 150, 2)]
    customers = [(f"c{i}", f"u{i}", 1, "city", "ST") for i in range(5)]
    products = [_product("p_hot", "cama")] + [_product(f"p{i}", "cama") for i in range(7)]
    t = _tables(spark, orders, items, payments, reviews, customers, products, [("cama", "bed")])

    fact = _fact(t)
    co = cleaning.clean_orders(t["order_headers"])
    cp = cleaning.clean_products(t["products"], t["category_translation"])
    plain = (
        co.join(t["customers"], "customer_id", "left")
        .join(t["order_items"].dropDuplicates().join(cp, "product_id", "left"), "order_id", "left")
        .join(t["order_payments"].dropDuplicates(), "order_id", "left")
        .join(t["order_reviews"].select("order_id", "review_score"), "order_id", "left")
    )
    plain = facts.derive_fact_columns(plain).select(*facts.FACT_COLUMNS)
    assert fact.count() == plain.count() == 40 * 2 + 150
    assert fact.exceptAll(plain).count() == 0 and plain.exceptAll(fact).count() == 0


def test_extra_columns_keep_payments_apart(spark):
    t = _tables(
        spark, [("o1", "c1", "delivered", T, T, T, D, E)], [], [("o1", 1, "voucher", 1, 5.0), ("o1", 1, "voucher", 1, 5.0)], [], [], [], []
    )
    assert _fact(t).count() == 1
    t["order_payments"] = t["order_payments"].withColumn("receipt", F.monotonically_increasing_id())
    assert _fact(t).count() == 2


def test_order_stays_when_its_items_disappear(spark):
    t = _tables(spark, [("o1", "c1", "delivered", T, T, T, D, E)], [("o1", 1, "p", "s", T, 1.0, 1.0)], [], [], [], [_product("p", "cama")], [])
    assert [r["product_id"] for r in _fact(t).collect()] == ["p"]
    t["order_items"] = t["order_items"].where("false")
    assert [r["product_id"] for r in _fact(t).collect()] == [None]


def test_order_without_an_id_stays_and_joins_nothing(spark):
    order = ("c1", "delivered", T, T, T, D, E)
    t = _tables(
        spark,
        [("o1", *order), (None, *order)],
        [("o1", 1, "p", "s", T, 1.0, 1.0), (None, 1, "p", "s", T, 1.0, 1.0)],
        [(None, 1, "voucher", 1, 5.0)],
        [],
        [("c1", "u1", 1000, "city", "ST")],
        [_product("p", "cama")],
        [],
    )
    rows = {(r["order_id"], r["product_id"], r["payment_value"], r["customer_city"]) for r in _fact(t).collect()}
    assert rows == {("o1", "p", None, "city"), (None, None, None, "city")}
