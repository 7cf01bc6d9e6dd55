"""The model of late deliveries ranks unseen orders, and looks only at what a purchase shows."""

import pytest
from pyspark.sql import functions as F

from orderlens.functions.columns import delivery_accuracy
from orderlens.operators import cleaning, delivery_risk
from orderlens.sources import load_raw_tables

SINCE = "2018-07-01"


@pytest.fixture(scope="module")
def tables(spark, root):
    return load_raw_tables(spark, f"{root}/sf0.01")


@pytest.fixture(scope="module")
def model(tables):
    return delivery_risk.learn(tables, SINCE)


def newer(tables):
    return tables["order_headers"].where(F.col("order_purchase_timestamp") >= F.lit(SINCE).cast("timestamp_ntz"))


def test_later_orders_are_ranked(spark, tables, model):
    risks = delivery_risk.score(spark, model, newer(tables), tables)
    assert risks.count() == newer(tables).select("order_id").distinct().count()
    assert risks.where("late_risk is null or late_risk < 0 or late_risk > 1").count() == 0
    delivered = cleaning.clean_orders(tables["order_headers"]).select("order_id", (delivery_accuracy() < 0).alias("late"))
    found = risks.join(delivered, "order_id").collect()
    late, punctual = ([r["late_risk"] for r in found if r["late"] == side] for side in (True, False))
    wins = sum((a > b) + (a == b) / 2 for a in late for b in punctual)
    assert len(late) > 50 and wins / len(late) / len(punctual) >= 0.8


def test_what_happens_after_the_purchase_changes_nothing(spark, tables):
    since = F.col("order_purchase_timestamp") >= F.lit(SINCE).cast("timestamp_ntz")
    later = {c: F.when(~since, F.col(c)) for c in ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")}
    later["order_status"] = F.when(since, F.lit("created")).otherwise(F.col("order_status"))
    changed = {**tables, "order_headers": tables["order_headers"].withColumns(later)}
    risks = [delivery_risk.score(spark, delivery_risk.learn(t, SINCE), newer(t), t) for t in (tables, changed)]
    found = [{r["order_id"]: r["late_risk"] for r in risk.collect()} for risk in risks]
    assert found[0] == pytest.approx(found[1], abs=1e-6)


def test_nothing_to_learn_from(tables):
    with pytest.raises(ValueError, match="no orders"):
        delivery_risk.learn(tables, "2001-01-01")
