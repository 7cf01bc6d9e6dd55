"""Decision tables on small made-up rows, and a forecast against what was really ordered."""

from datetime import date
from datetime import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.operators import decisions, reports
from orderlens.plans import jobs

from conftest import duck
from test_investigations import order, rows, table


def test_promise_is_the_shortest_that_is_kept_as_often(spark):
    days = {"o1": (1, 0), "o2": (3, 1), "o3": (7, 0), "o4": (12, 0)}  # o4 is late
    orders = table(spark, "order_headers", *[
        order(o, dt(2018, 8, 1)) | dict(
            order_delivered_customer_date=dt(2018, 8, 1 + d, h), order_estimated_delivery_date=dt(2018, 8, 11))
        for o, (d, h) in days.items()])
    items = table(spark, "order_items", *[dict(order_id=o, order_item_id=i, seller_id=s) for o in days for i, s in ((1, "s1"), (2, "s2"))])
    customers = table(spark, "customers", dict(customer_id="c1", customer_state="SP"))
    sellers = table(spark, "sellers", dict(seller_id="s1", seller_state="RJ"), dict(seller_id="s2", seller_state="RJ"))
    assert rows(decisions.delivery_promises(orders, items, customers, sellers)) == [("RJ", "SP", 4, 3, 10.0, 7)]


def test_orders_are_open_from_purchase_to_the_day_before_delivery(spark):
    orders = table(spark, "order_headers",
        order("o1", dt(2018, 9, 7, 23)),  # delivered on the 9th
        order("o1", dt(2018, 9, 7, 23)),
        order("o2", dt(2018, 9, 9)),  # delivered on the day of purchase
        dict(order_id="o3", order_status="shipped", order_purchase_timestamp=dt(2018, 9, 8, 1)),
        dict(order_id="o4", order_status="canceled", order_purchase_timestamp=dt(2018, 9, 1)),
        dict(order_id="o5", order_status="created", order_purchase_timestamp=dt(2018, 9, 10)))
    paid = table(spark, "order_payments", dict(order_id="o1", payment_value=0.1), dict(order_id="o3", payment_value=0.2))
    assert sorted(decisions.unrealised_revenue(orders, reports.order_totals(paid)).collect()) == [
        (date(2018, 9, 7), 1, 0.1), (date(2018, 9, 8), 2, 0.3), (date(2018, 9, 9), 1, 0.2), (date(2018, 9, 10), 2, 0.2)]


def test_offers_without_orders_are_kept(spark):
    nothing = table(spark, "order_headers"), table(spark, "order_items")
    assert rows(decisions.free_shipping_offer(*nothing)) == [(120, 0, 0.0, 0, 0), (150, 0, 0.0, 0, 0)]


@pytest.mark.parametrize("month,before", [("2018-07", "2018-06"), ("2018-04", "2018-03")])
def test_forecast_beats_the_month_before(spark, root, month, before):
    folder = f"{root}/sf0.1"
    expected = {r[0]: r[1] for r in jobs.stock_forecast(spark, folder, month).collect()}
    sold = duck(folder).execute("""
        SELECT COALESCE(product_category_name_english, 'unknown'), strftime(placed, '%Y-%m'), COUNT(*)
        FROM (SELECT DISTINCT * FROM order_items) JOIN products USING (product_id)
        JOIN (SELECT order_id, MIN(order_purchase_timestamp) AS placed FROM order_headers GROUP BY 1) USING (order_id)
        LEFT JOIN category_translation USING (product_category_name)
        WHERE product_weight_g IS NOT NULL GROUP BY 1, 2""").fetchall()
    real = {c: n for c, m, n in sold if m == month}
    naive = {c: n for c, m, n in sold if m == before}

    def error(forecast):
        return sum(abs(forecast.get(c, 0) - real.get(c, 0)) for c in {*forecast, *real})

    assert error(expected) < error(naive)


def test_forecast_ignores_later_orders(spark, root):
    t = {n: spark.read.parquet(f"{root}/sf0.001/{n}.parquet") for n in ("order_headers", "order_items", "products")}
    products = t["products"].select("product_id", F.lit("all").alias("product_category_name_english"))
    earlier = t["order_headers"].where("order_purchase_timestamp < '2018-03-01'")
    found = [rows(decisions.stock_forecast(o, t["order_items"], products, "2018-03")) for o in (t["order_headers"], earlier)]
    assert found[0] == found[1] and found[0][0][1] > 0
