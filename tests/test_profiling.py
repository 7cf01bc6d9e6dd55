"""Profiling on hand-built tables with nulls and repeats."""

from orderlens.operators import profiling as P


def test_duplicates_count_rows_with_nulls(spark):
    df = spark.createDataFrame(
        [("a", None), ("a", None), ("a", None), ("b", "x"), ("B", "x"), ("b ", "x")], "k string, v string"
    )
    assert P.duplicate_rows("t", df).first()["duplicate_rows"] == 2


def test_rows_with_nulls_first_five_nulls_first(spark):
    rows = [("z", 1, None), (None, 2, "q"), ("a", None, "x"), ("a", 1, None), ("b", 2, "c"), ("m", None, None)]
    df = spark.createDataFrame(rows, "k string, n int, s string")
    got = [tuple(r) for r in P.rows_with_nulls("t", df, 3).orderBy("position").collect()]
    assert got == [
        ("t", 1, None, ["k"]),
        ("t", 2, "a", ["n"]),
        ("t", 3, "a", ["s"]),
    ]


def test_null_profile_and_schema_profile(spark):
    df = spark.createDataFrame([("a", None, ""), (None, None, " "), ("c", 1.0, None)], "k string, x double, s string")
    prof = {(r["column_name"]): tuple(r) for r in P.schema_profile({"t": df}).collect()}
    assert prof["k"] == ("t", "k", 1, "string", 2, 3)
    assert prof["x"][3:] == ("double", 1, 3)
    nulls = {r["column_name"]: (r["null_count"], r["null_pct"]) for r in P.null_profile({"t": df}).collect()}
    assert nulls == {"k": (1, 1 / 3 * 100), "x": (2, 2 / 3 * 100), "s": (1, 1 / 3 * 100)}


def test_negative_counts_keep_zeros(spark):
    pay = spark.createDataFrame([(0.0,), (-1.0,), (None,)], "payment_value double")
    items = spark.createDataFrame([(1.0, 0.0)], "price double, freight_value double")
    got = {r[0]: r[1] for r in P.negative_counts(pay, items).collect()}
    assert got == {"payment_value": 1, "price": 0, "freight_value": 0}


def test_status_counts_exact_text(spark):
    df = spark.createDataFrame(
        [("delivered",), ("delivered",), ("Delivered",), ("delivered ",), (None,)], "order_status string"
    )
    got = [tuple(r) for r in P.status_counts(df).orderBy("position").collect()]
    assert got == [("delivered", 2, 1), ("Delivered", 1, 2), ("delivered ", 1, 3)]
