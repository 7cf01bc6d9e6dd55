"""Investigations on small made-up rows whose results are worked out by hand."""

from datetime import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.operators import baskets, integrity, investigations, rfm
from orderlens.sources.schemas import RAW_SCHEMAS


def table(spark, name: str, *rows: dict):
    """Rows of a raw table; columns that a row leaves out are null."""
    schema = RAW_SCHEMAS[name]
    frame = spark.createDataFrame([tuple(r.get(c) for c, _ in schema) for r in rows], ", ".join(
        f"{c} {'double' if t.startswith('decimal') else t}" for c, t in schema))
    return frame.select(*[F.col(c).cast(t) for c, t in schema])


def order(order_id, bought, late=False, customer="c1"):
    return dict(
        order_id=order_id,
        customer_id=customer,
        order_status="delivered",
        order_purchase_timestamp=bought,
        order_delivered_carrier_date=dt(2018, 9, 2),
        order_delivered_customer_date=dt(2018, 9, 11 if late else 9),
        order_estimated_delivery_date=dt(2018, 9, 10),
    )


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_pairs_of_an_order_in_several_blocks(spark):
    many = [("big", f"p{i:02}") for i in range(30)] + [("small", "p01"), ("small", "p02"), ("single", "p03")]
    found = baskets.product_pairs(spark.createDataFrame(many, "order_id string, product_id string"), per_block=7).collect()
    assert len(found) == 30 * 29 // 2 + 1 and len(set(found)) == 30 * 29 // 2
    assert all(a < b for a, b in found)


def test_bundles_ignore_units_sellers_and_undelivered_orders(spark):
    orders = table(spark, "order_headers", *[order(f"o{i}", dt(2018, 8, 1)) for i in range(1, 5)])
    sold = [("o1", "a", "s1"), ("o1", "a", "s2"), ("o1", "b", "s1"), ("o2", "b", "s1"), ("o2", "a", "s1"), ("o3", "a", "s1"),
            ("o4", "c", "s1"), ("x", "a", "s1"), ("x", "c", "s1")]
    items = table(spark, "order_items", *[dict(order_id=o, product_id=p, seller_id=s) for o, p, s in sold])
    assert rows(baskets.bundle_candidates(orders, items)) == [("a", "b", 2, 3, 2, 2 * 4 / (3 * 2))]


def test_words_are_runs_of_letters_and_marks(spark):
    text = "Não gostei!! NÃO\r\nchegou2dias 😀 código ́abc nao"
    frame = spark.createDataFrame([(None, text), ("Ótimo", None), (None, None)], "title string, message string")
    found = [r[0] for r in frame.select(investigations.comment_words("title", "message")).collect()]
    assert found == [["não", "gostei", "chegou", "dias", "código", "abc", "nao"], ["ótimo"], []]


def test_one_star_reviews_count_once_an_item(spark):
    orders = table(spark, "order_headers", order("o1", dt(2018, 8, 1), late=True), order("o2", dt(2018, 8, 1)))
    items = table(spark, "order_items", *[dict(order_id="o1", order_item_id=i, product_id="p1") for i in (1, 2)],
                  dict(order_id="o2", order_item_id=1, product_id="gone"))
    products = spark.createDataFrame([("p1", "toys")], "product_id string, product_category_name_english string")
    reviews = table(spark, "order_reviews", dict(order_id="o1", review_score=1, review_comment_message="bad bad"),
                    dict(order_id="o1", review_score=1, review_comment_message="bad bad"),
                    dict(order_id="o2", review_score=4, review_comment_title="Bad", review_comment_message="box"),
                    dict(order_id="o2"), dict(order_id="x", review_score=1))
    assert rows(investigations.one_star_causes(orders, items, products, reviews)) == [
        ("category", "toys", 2, 2, 100.0), ("delivery", "late", 2, 2, 100.0), ("delivery", "on_time", 1, 0, 0.0),
        ("word", "bad", 3, 2, pytest.approx(200 / 3)), ("word", "box", 1, 0, 0.0)]


def test_references_between_tables(spark):
    ids = lambda name, values: spark.createDataFrame([(v, x) for v, x in values], f"{name} string, more string")
    child = ids("key", [("a", "1"), ("a", "1"), ("A", "1"), (None, "1"), ("b", "1")])
    parent = ids("key", [("a", "1"), ("a", "1"), ("b", None), ("b", "2"), ("unused", "1"), ("unused", "2"), (None, "1"), (None, "2")])
    assert rows(integrity.reference_check(child, parent, "key")) == [(5, 1, 1, 2)]
    assert rows(integrity.reference_check(child.where("false"), parent, "key")) == [(0, 0, 0, 2)]
    assert rows(integrity.reference_check(child, parent.where("false"), "key")) == [(5, 1, 4, 0)]


def test_payments_are_reconciled_without_multiplying(spark):
    orders = table(spark, "order_headers", *[order(o, dt(2018, 8, 1)) for o in ("even", "short", "free", "unpaid")])
    item = lambda o, n, price: dict(order_id=o, order_item_id=n, price=price, freight_value=1.0)
    pay = lambda o, n, value: dict(order_id=o, payment_sequential=n, payment_value=value)
    items = table(spark, "order_items", item("even", 1, 9.0), item("even", 2, 9.0), item("even", 2, 9.0), item("short", 1, 0.1),
                  item("unpaid", 1, 4.0), item("elsewhere", 1, 4.0))
    payments = table(spark, "order_payments", pay("even", 1, 5.0), pay("even", 2, 15.0), pay("short", 1, 1.09))
    assert rows(integrity.payment_reconciliation(orders, items, payments)) == [
        ("short", 1.1, 1.09, -0.01), ("unpaid", 5.0, 0.0, -5.0)]


def test_cohorts_follow_people_by_calendar_month(spark):
    bought = [("o1", dt(2018, 1, 31), "c1"), ("o2", dt(2018, 2, 1), "c2"), ("o3", dt(2018, 2, 27), "c2"), ("o4", dt(2018, 1, 1), "c3"),
              ("o5", dt(2019, 1, 1), "c3"), ("o6", dt(2018, 3, 1), "nobody")]
    orders = table(spark, "order_headers", *[order(o, t, customer=c) for o, t, c in bought])
    people = table(spark, "customers", *[dict(customer_id=c, customer_unique_id=u) for c, u in (("c1", "u1"), ("c2", "u1"), ("c3", "u3"))])
    assert rows(investigations.repeat_purchase_cohorts(orders, people)) == [
        ("2018-01", 0, 2, 2, 100.0), ("2018-01", 1, 1, 2, 50.0), ("2018-01", 12, 1, 2, 50.0)]


def test_quarters_without_orders_stay_gaps(spark):
    bought = [("o1", dt(2017, 1, 1)), ("o2", dt(2017, 4, 1)), ("o3", dt(2017, 12, 31)), ("o4", dt(2018, 3, 31))]
    orders = table(spark, "order_headers", *[order(o, t, late=o == "o4") for o, t in bought])
    totals = spark.createDataFrame([("o1", 100), ("o2", 150), ("o4", 50)], "order_id string, order_total int")
    reviews = table(spark, "order_reviews", dict(order_id="o4", review_score=2), dict(order_id="o4", review_score=5), dict(order_id="o4"))
    people = table(spark, "customers", dict(customer_id="c1", customer_unique_id="u1"))
    assert rows(investigations.revenue_slowdown(orders, totals, reviews, people)) == [
        ("2017-Q1", 1, 100.0, None, None, 1, 0.0, None), ("2017-Q2", 1, 150.0, 50.0, None, 0, 0.0, None),
        ("2017-Q4", 1, 0.0, None, None, 0, 0.0, None), ("2018-Q1", 1, 50.0, None, -50.0, 0, 100.0, 3.5)]


def test_sellers_share_a_review_but_not_each_others_units(spark):
    orders = table(spark, "order_headers", order("o1", dt(2018, 8, 1)), order("o2", dt(2018, 8, 1)))
    sold = [("o1", 1, "s1", 1), ("o1", 2, "s1", 3), ("o1", 3, "s2", 3), ("o2", 1, "s1", 3), ("o2", 1, "s1", 3)]
    items = table(spark, "order_items", *[
        dict(order_id=o, order_item_id=n, seller_id=s, price=1.1, shipping_limit_date=dt(2018, 9, day)) for o, n, s, day in sold])
    reviews = table(spark, "order_reviews", dict(order_id="o1", review_score=1), dict(order_id="o2", review_score=4), dict(order_id="o2", review_score=4))
    sellers = table(spark, "sellers", dict(seller_id="s1", seller_state="SP"), dict(seller_id="s3", seller_state="RJ"))
    assert rows(investigations.seller_scorecard(orders, items, reviews, sellers)) == [
        ("s1", "SP", 2, 3, 3.3, pytest.approx(100 / 3), 3.0), ("s2", None, 1, 1, 1.1, 0.0, 1.0), ("s3", "RJ", 0, 0, 0.0, None, None)]


def test_people_without_an_earlier_segment(spark):
    make = lambda *r: spark.createDataFrame(list(r), "customer_unique_id string, Segment string")
    moved = rfm.segment_movement(make(("a", "Lost"), ("b", "Lost")), make(("a", "Lost"), ("b", "At Risk"), ("c", "Lost")))
    assert set(map(tuple, moved.collect())) == {("Lost", "Lost", 1), ("Lost", "At Risk", 1), (None, "Lost", 1)}
