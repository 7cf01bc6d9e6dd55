"""Column expressions on small hand-built rows."""

from datetime import datetime

from pyspark.sql import functions as F

from orderlens.functions import columns as C


def test_floored_days_six_hours_late_is_minus_one(spark):
    df = spark.createDataFrame(
        [(datetime(2018, 1, 10), datetime(2018, 1, 10, 6)), (datetime(2018, 1, 10), datetime(2018, 1, 7, 23))],
        "est timestamp_ntz, got timestamp_ntz",
    )
    got = [r[0] for r in df.select(C.delivery_accuracy("est", "got")).collect()]
    assert got == [-1, 2]


def test_shipping_ratio_zero_or_null_price(spark):
    df = spark.createDataFrame(
        [(1.0, 0.0), (5.0, None), (10.0, 40.0), (-2.0, 8.0)], "freight double, price double"
    )
    got = [r[0] for r in df.select(C.shipping_ratio("freight", "price")).collect()]
    assert got == [None, None, 25.0, -25.0]


def test_approval_minutes_fractional(spark):
    df = spark.createDataFrame(
        [(datetime(2018, 1, 1, 10, 0, 0), datetime(2018, 1, 1, 10, 1, 30))], "a timestamp_ntz, b timestamp_ntz"
    )
    assert df.select(C.approval_minutes("a", "b")).first()[0] == 1.5


def test_round_half_even_on_scaled_double(spark):
    df = spark.createDataFrame([(2.25,), (0.25,), (2.45,), (-0.35,), (None,)], "x double")
    got = [r[0] for r in df.select(C.round_half_even("x", 1)).collect()]
    assert got == [2.2, 0.2, 2.4, -0.4, None]


def test_currency_text(spark):
    df = spark.createDataFrame([(1234567.5,), (-2500.5,), (0.4,), (None,)], "x double")
    got = [tuple(r) for r in df.select(C.currency_text("x", 0), C.currency_text("x", 2), C.millions_text("x")).collect()]
    assert got[0] == ("R$ 1,234,568", "R$ 1,234,567.50", "R$1.23M")
    assert got[1] == ("R$ -2,500", "R$ -2,500.50", "R$-0.00M")
    assert got[2] == ("R$ 0", "R$ 0.40", "R$0.00M")
    assert got[3] == (None, None, None)


def test_segment_rules_over_all_score_triples(spark):
    triples = spark.range(125).select(
        (F.col("id") / 25 + 1).cast("int").alias("R_Score"),
        ((F.col("id") / 5) % 5 + 1).cast("int").alias("F_Score"),
        (F.col("id") % 5 + 1).cast("int").alias("M_Score"),
    )
    counts = dict(triples.groupBy(C.segment_label().alias("s")).count().collect())
    assert counts == {
        "Champions": 8,
        "Loyal Customers": 37,
        "Potential Loyalists": 10,
        "New Customers": 20,
        "At Risk": 30,
        "Lost": 20,
    }


def test_month_key_and_label(spark):
    df = spark.createDataFrame([(datetime(2017, 1, 31, 23, 59, 59),)], "t timestamp_ntz")
    assert tuple(df.select(C.month_key("t"), C.month_label("t")).first()) == ("2017-01", "Jan 2017")
