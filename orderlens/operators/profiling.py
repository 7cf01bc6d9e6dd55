"""Data-quality profiling of the raw tables, before any cleaning.

Each profile is one aggregate pass per table (column counts with ``count``/``count_if``,
whole-row repeats with a grouped count), combined with ``unionByName``; so profiling many
columns costs a scan per table, not a scan per column. NaN counts as null; an empty string
does not.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.cleaning import delivered_orders


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Rows of every frame, matched by column name."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def _q(name: str):
    return F.col(f"`{name}`")


def table_shape(name: str, df: DataFrame) -> DataFrame:
    """One row: table name, rows (repeats included) and stored column count."""
    return df.agg(F.count("*").alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
    )


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([table_shape(n, df) for n, df in tables.items()])


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """Per column: position, type as read, non-null rows and all rows (one pass)."""
    cols = df.columns
    counts = df.agg(F.count("*").alias("__rows"), *[F.count(_q(c)).alias(f"c{i}") for i, c in enumerate(cols)])
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.col(f"c{i}").alias("non_null"),
        )
        for i, c in enumerate(cols)
    ]
    return counts.select(F.col("__rows").alias("row_count"), F.explode(F.array(*entries)).alias("e")).select(
        F.lit(name).alias("table_name"),
        "e.column_name",
        F.col("e.position").cast("int").alias("position"),
        "e.data_type",
        F.col("e.non_null").cast("bigint").alias("non_null"),
        F.col("row_count").cast("bigint"),
    )


def schema_profile(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([column_profile(n, df) for n, df in tables.items()])


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column holding nulls: null rows and their percentage of the table's rows."""
    prof = schema_profile(tables)
    return prof.select(
        "table_name",
        "column_name",
        (F.col("row_count") - F.col("non_null")).alias("null_count"),
        ((F.col("row_count") - F.col("non_null")).cast("double") / F.col("row_count") * F.lit(100.0)).alias(
            "null_pct"
        ),
    ).where(F.col("null_count") > 0)


def null_profile_by_status(orders: DataFrame) -> DataFrame:
    return (
        orders.where(F.col("order_status").isNotNull())
        .groupBy("order_status")
        .agg(
            F.count_if(F.col("order_approved_at").isNull()).alias("approved_nulls"),
            F.count_if(F.col("order_delivered_carrier_date").isNull()).alias("carrier_nulls"),
            F.count_if(F.col("order_delivered_customer_date").isNull()).alias("delivered_nulls"),
        )
    )


def duplicate_rows(name: str, df: DataFrame) -> DataFrame:
    """Rows minus distinct rows, null equal to null. The grouped count combines copies on
    the map side, so a row repeated very often does not overload one task."""
    groups = df.groupBy(*[_q(c) for c in df.columns]).agg(F.count("*").alias("copies"))
    return groups.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("duplicate_rows")).select(
        F.lit(name).alias("table_name"), F.col("duplicate_rows").cast("bigint")
    )


def duplicate_count(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([duplicate_rows(n, df) for n, df in tables.items()])


def status_counts(orders: DataFrame) -> DataFrame:
    counts = orders.where(F.col("order_status").isNotNull()).groupBy("order_status").agg(
        F.count("*").alias("order_count")
    )
    order = [F.col("order_count").desc(), F.col("order_status").asc()]
    return counts.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


# Money columns audited for negative values: (table, column).
NEGATIVE_CHECKS = [("order_payments", "payment_value"), ("order_items", "price"), ("order_items", "freight_value")]


def negative_counts(payments: DataFrame, items: DataFrame) -> DataFrame:
    pay = payments.agg(F.count_if(F.col("payment_value") < 0).alias("payment_value"))
    itm = items.agg(
        F.count_if(F.col("price") < 0).alias("price"), F.count_if(F.col("freight_value") < 0).alias("freight_value")
    )
    both = pay.crossJoin(itm)
    return both.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("measure"), F.col(c).cast("bigint").alias("negative_count"))
                    for c in ("payment_value", "price", "freight_value")
                ]
            )
        ).alias("e")
    ).select("e.measure", "e.negative_count")


def review_score_range(reviews: DataFrame) -> DataFrame:
    return reviews.agg(
        F.min("review_score").cast("int").alias("min_score"), F.max("review_score").cast("int").alias("max_score")
    )


def rows_with_nulls(name: str, df: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` smallest rows (all columns in stored order, nulls first) holding a null."""
    cols = df.columns
    any_null = reduce(lambda a, b: a | b, [_q(c).isNull() for c in cols])
    order = [_q(c).asc_nulls_first() for c in cols]
    top = df.where(any_null).orderBy(*order).limit(n)
    null_names = F.filter(F.array(*[F.when(_q(c).isNull(), F.lit(c)) for c in cols]), lambda x: x.isNotNull())
    return top.select(
        F.lit(name).alias("table_name"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        _q(cols[0]).cast("string").alias("row_key"),
        null_names.alias("null_columns"),
    )


def dedup_counts(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Rows before and after whole-row deduplication of the cleaned orders, items, payments."""

    def before_after(name: str, df: DataFrame) -> DataFrame:
        groups = df.groupBy(*[_q(c) for c in df.columns]).agg(F.count("*").alias("copies"))
        return groups.agg(
            F.coalesce(F.sum("copies"), F.lit(0)).alias("rows_before"), F.count("*").alias("rows_after")
        ).select(
            F.lit(name).alias("table_name"),
            F.col("rows_before").cast("bigint"),
            F.col("rows_after").cast("bigint"),
            (F.col("rows_before") - F.col("rows_after")).cast("bigint").alias("removed"),
        )

    return union_all(
        [
            before_after("orders_clean", delivered_orders(orders)),
            before_after("order_items", items),
            before_after("order_payments", payments),
        ]
    )


def table_findings(name: str, df: DataFrame) -> DataFrame:
    """Every audit finding of one table, from a single read.

    Equal rows are counted first, combined before the shuffle; all findings then follow from the
    distinct rows and their numbers of copies.
    """
    cols = {c: f"c{i}" for i, c in enumerate(df.columns)}
    distinct = df.toDF(*cols.values()).groupBy(*cols.values()).agg(F.count("*").alias("copies"))

    def rows_where(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("copies"))), F.lit(0))

    rows = rows_where(F.lit(True))
    found = [("rows", None, rows), ("columns", None, F.lit(len(cols))), ("duplicates", None, rows - F.count("*"))]
    found += [("nulls", c, F.nullif(rows_where(F.col(i).isNull()), F.lit(0))) for c, i in cols.items()]
    found += [("negative", c, rows_where(F.col(cols[c]) < 0)) for t, c in NEGATIVE_CHECKS if t == name]
    if name == "order_reviews":
        score = F.col(cols["review_score"])
        found += [("min", "review_score", F.min(score)), ("max", "review_score", F.max(score))]
    entries = [
        F.struct(
            F.lit(check).alias("check"),
            F.lit(column).cast("string").alias("column_name"),
            value.cast("bigint").alias("value"),
        )
        for check, column, value in found
    ]
    return (
        distinct.agg(F.array(*entries).alias("found"))
        .select(F.lit(name).alias("table_name"), F.inline("found"))
        .where(F.col("value").isNotNull())
    )


def data_quality_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """All findings in long form: (table_name, check, column_name, value).

    Columns without nulls and the score range of a table without scores are left out.
    """
    return union_all([table_findings(n, df) for n, df in tables.items()])
