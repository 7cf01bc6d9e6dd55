"""Reading headed CSV exports: byte-order mark, quoted line breaks, doubled quotes, null tokens."""

import os
import tempfile

import pytest

from orderlens.plans import jobs
from orderlens.sources import MissingColumnError
from orderlens.sources.csv_io import export_csv, read_csv, read_csv_table


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="orderlens-csv-")
    path = os.path.join(folder, "t.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_dirty_csv(spark):
    # Made-up review rows for the test.
    text = (
        "﻿id,msg,score\r\n"
        '1,"two\nlines",5\r\n'
        '2,"say ""hi""",NA\r\n'
        "3,,4\r\n"
        '4," spaced ",N/A\r\n'
        "5,nan,NULL"
    )
    df = read_csv(spark, _write(text), multiline=True)
    assert df.columns == ["id", "msg", "score"]
    got = sorted(tuple(r) for r in df.collect())
    assert got == [
        ("1", "two\nlines", "5"),
        ("2", 'say "hi"', None),
        ("3", None, "4"),
        ("4", " spaced ", None),
        ("5", None, None),
    ]


def test_wrong_field_count_fails(spark):
    with pytest.raises(Exception):
        read_csv(spark, _write("a,b\n1,2\n3,4,5\n")).collect()


@pytest.mark.parametrize("multiline", [False, True])
def test_wrong_field_count_fails_when_few_columns_are_read(spark, multiline):
    for bad in ("3,4,5", "6"):
        with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE|Malformed"):
            read_csv(spark, _write(f"a,b\n1,2\n{bad}\n"), multiline=multiline).select("b").collect()


def test_city_with_a_line_break(spark):
    # A made-up seller for the test.
    folder = tempfile.mkdtemp(prefix="orderlens-csv-")
    with open(os.path.join(folder, "sellers.csv"), "w", encoding="utf-8", newline="") as f:
        f.write('seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,123,"two\nlines",SP\n')
    assert [tuple(r) for r in read_csv_table(spark, folder, "sellers").collect()] == [("s1", 123, "two\nlines", "SP")]


def test_export_round_trip(spark):
    # Made-up text with commas, quotes, line breaks and spaces.
    rows = [("a,b", 'q"q', "l1\r\nl2"), ("  lead", None, "trail  "), ("", "x", "y")]
    df = spark.createDataFrame(rows, "c1 string, c2 string, c3 string")
    out = os.path.join(tempfile.mkdtemp(prefix="orderlens-csv-"), "export")
    export_csv(df, out, bom=True)
    back = read_csv(spark, out, multiline=True)
    assert back.columns == ["c1", "c2", "c3"]

    def key(r):
        return tuple("" if v is None else v for v in r)

    # An empty field reads as null, like a missing value.
    want = [tuple(None if v == "" else v for v in r) for r in rows]
    assert sorted((tuple(r) for r in back.collect()), key=key) == sorted(want, key=key)


def _exports(tables: dict[str, str]) -> str:
    folder = tempfile.mkdtemp(prefix="orderlens-csv-")
    for name, text in tables.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return folder


# A made-up order with a line break in its payment type, columns in an order of their own, an
# extra column, a fraction of a second and whole numbers written as decimals.
ORDER = {
    "order_headers": "customer_id,order_id,order_status,order_purchase_timestamp,order_approved_at,order_delivered_carrier_date,"
    "order_delivered_customer_date,order_estimated_delivery_date,channel\n"
    "c1,o1,delivered,2018-01-02 03:04:05.000006,,2018-01-03 00:00:00,2018-01-05 06:00:00,2018-01-05 00:00:00,web\n",
    "order_items": "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\n"
    "o1,1,p1,s1,2018-01-04 00:00:00,10.50,2.1\n",
    "order_payments": "order_id,payment_sequential,payment_type,payment_installments,payment_value\n"
    'o1,1,"credit\ncard",1,12.60\n',
    "order_reviews": "review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,"
    "review_answer_timestamp\nr1,o1,5,,,2018-01-06 00:00:00,2018-01-07 00:00:00\n",
    "customers": "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\nc1,u1,01234,NA,SP\n",
    "products": "product_id,product_category_name,product_name_lenght,product_description_lenght,product_photos_qty,"
    "product_weight_g,product_length_cm,product_height_cm,product_width_cm\np1,toys,58.0,100,1,200,1,2,3\n",
    "category_translation": "product_category_name,product_category_name_english\ntoys,toys_en\n",
}


def test_fact_from_exports(spark):
    row = jobs.fact_from_csv_exports(spark, _exports(ORDER)).first()
    assert row["payment_type"] == "credit\ncard" and row["customer_city"] is None
    assert row["order_purchase_timestamp"].microsecond == 6 and row["order_approved_at"] == row["order_purchase_timestamp"]
    assert (row["product_name_lenght"], row["customer_zip_code_prefix"], row["delivery_accuracy"]) == (58, 1234, -1)
    assert (float(row["payment_value"]), row["shipping_ratio"], row["product_category_name_english"]) == (12.6, 20.0, "toys_en")


@pytest.mark.parametrize(
    "table, old, new",
    [
        ("order_items", "10.50", "10.50d"),
        ("order_items", "2018-01-04 00:00:00", "2018"),
        ("order_payments", "12.60", "twelve"),
        ("order_payments", "12.60", "12.60,1"),
        ("order_reviews", ",5,", ",5.5,"),
    ],
)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_bad_exports_fail(spark, table, old, new, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception, match="not a valid|MALFORMED|FAILED_READ_FILE|Malformed"):
            jobs.fact_from_csv_exports(spark, _exports({**ORDER, table: ORDER[table].replace(old, new)})).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_missing_column_fails(spark):
    text = ORDER["order_payments"].replace("payment_installments,", "").replace(",1,12.60", ",12.60")
    with pytest.raises(MissingColumnError, match="payment_installments"):
        jobs.fact_from_csv_exports(spark, _exports({**ORDER, "order_payments": text}))


def test_files_of_a_table_must_share_their_header(spark):
    folder = tempfile.mkdtemp(prefix="orderlens-csv-")
    os.mkdir(os.path.join(folder, "t.csv"))
    for name, text in (("1.csv", "a,b\n1,2\n"), ("2.csv", "a,b\n3,4\n"), ("3.csv", "b,a\n5,6\n")):
        with open(os.path.join(folder, "t.csv", name), "w") as f:
            f.write(text)
        if name != "3.csv":
            assert read_csv(spark, os.path.join(folder, "t.csv"), multiline=True).count() == int(name[0])
    with pytest.raises(Exception, match="header"):
        read_csv(spark, os.path.join(folder, "t.csv"), multiline=True).collect()
