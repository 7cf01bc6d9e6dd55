"""Revenue reports over the report selection, and order-grain revenue over payments.

Money is summed as ``decimal(18,2)`` and turned into a double only at the end, so totals are
exact to the cent, equal however the rows are partitioned, and ties between totals are real
ties. Fact-grain sums count a payment once per item and review row of its order, as the
interactive report does; ``order_grain_revenue`` counts each order's payments once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import currency_text, millions_text, month_key, month_label
from orderlens.operators.cleaning import drop_repeats

MONEY = "decimal(18,2)"


def money_sum(c: str | Column) -> Column:
    """Exact sum of a money column as a double; 0 when every value is null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col.cast(MONEY)), F.lit(0).cast(MONEY)).cast("double")


def _numbered(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number the rows of a small, bounded result from 1 in ``order``."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def revenue_by_category(selection: DataFrame) -> DataFrame:
    """Revenue per non-null English category, at fact grain."""
    return (
        selection.where(F.col("product_category_name_english").isNotNull())
        .groupBy("product_category_name_english")
        .agg(money_sum("payment_value").alias("revenue"))
    )


def top_categories(by_category: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` categories with most revenue (5 <= n <= 20), ties by category text, ranked."""
    if not 5 <= int(n) <= 20:
        raise ValueError("n must lie between 5 and 20")
    order = [F.col("revenue").desc(), F.col("product_category_name_english").asc()]
    top = by_category.orderBy(*order).limit(int(n))
    return _numbered(top, order, "rank").select("rank", "product_category_name_english", "revenue")


def monthly_revenue(selection: DataFrame) -> DataFrame:
    """Revenue per purchase month present in the selection, numbered in time order."""
    months = selection.groupBy("month_year").agg(money_sum("payment_value").alias("revenue"))
    return _numbered(months, [F.col("month_year").asc()]).select("month_year", "revenue", "position")


def category_monthly_revenue(selection: DataFrame) -> DataFrame:
    """Revenue per non-null English category and purchase month."""
    return (
        selection.where(F.col("product_category_name_english").isNotNull())
        .groupBy("product_category_name_english", "month_year")
        .agg(money_sum("payment_value").alias("revenue"))
    )


def monthly_revenue_stats(monthly: DataFrame) -> DataFrame:
    """Count, mean, lowest, highest and median of the monthly totals; no row when empty.

    The months are few, so the exact median of their totals is cheap: the two middle totals
    are found by rank and averaged.
    """
    ranked = monthly.select(
        F.col("revenue"),
        F.row_number().over(Window.orderBy("revenue")).alias("r"),
        F.count("*").over(Window.partitionBy()).alias("n"),
    )
    lo = F.floor((F.col("n") - 1) / 2) + 1
    hi = F.ceil((F.col("n") - 1) / 2) + 1
    return ranked.agg(
        F.count("*").alias("months"),
        (F.sum(F.col("revenue").cast(MONEY)).cast("double") / F.count("*")).alias("mean_revenue"),
        F.min("revenue").alias("min_revenue"),
        F.max("revenue").alias("max_revenue"),
        (
            (F.max(F.when(F.col("r") == lo, F.col("revenue"))) + F.max(F.when(F.col("r") == hi, F.col("revenue"))))
            / F.lit(2.0)
        ).alias("median_revenue"),
    ).where(F.col("months") > 0)


def peak_month(monthly: DataFrame) -> DataFrame:
    """The month with the highest revenue, the earliest on ties; no row when empty."""
    return monthly.orderBy(F.col("revenue").desc(), F.col("month_year").asc()).limit(1).select(
        "month_year", "revenue"
    )


def order_totals(order_payments: DataFrame) -> DataFrame:
    """Amount paid per order over the deduplicated payments, and the number of payments."""
    return (
        drop_repeats(order_payments)
        .groupBy("order_id")
        .agg(
            F.sum(F.col("payment_value").cast(MONEY)).alias("order_total"),
            F.count("*").alias("payment_count"),
        )
    )


def order_grain_revenue(orders_clean: DataFrame, totals: DataFrame, years=(2017, 2018)) -> DataFrame:
    """Monthly revenue paid, each order's payments counted once.

    Distinct (order, month) pairs of the cleaned orders meet the order totals; an order with
    two differing cleaned rows in different months counts in each.
    """
    orders = orders_clean.select(
        "order_id", F.year("order_purchase_timestamp").alias("year"), month_key().alias("month_year")
    )
    if years:
        orders = orders.where(F.col("year").isin([int(y) for y in years]))
    paid = orders.select("order_id", "month_year").distinct().join(totals, "order_id", "inner")
    return paid.groupBy("month_year").agg(
        F.sum("order_total").cast("double").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )


def dashboard_kpis(selection: DataFrame) -> DataFrame:
    """Headline figures of a selection: revenue, orders, mean order value, people, first and
    last month. No row for an empty selection.

    The mean order value is the total paid over the number of orders, which equals the mean of
    the per-order sums with unpaid orders counting 0; so one aggregate pass is enough.
    """
    totals = selection.agg(
        F.count("*").alias("rows"),
        money_sum("payment_value").alias("total_revenue"),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_unique_id").alias("total_customers"),
        F.min("order_purchase_timestamp").alias("first_ts"),
        F.max("order_purchase_timestamp").alias("last_ts"),
    )
    return totals.where(F.col("rows") > 0).select(
        "total_revenue",
        F.col("total_orders").cast("bigint"),
        (F.col("total_revenue") / F.col("total_orders")).alias("avg_order_value"),
        F.col("total_customers").cast("bigint"),
        month_label("first_ts").alias("first_month"),
        month_label("last_ts").alias("last_month"),
    )


def filter_domains(view: DataFrame) -> DataFrame:
    """The filter choices: distinct years and distinct English categories, numbered."""
    years = (
        view.where(F.col("year").isNotNull())
        .select(F.col("year").cast("bigint").alias("v"))
        .distinct()
        .select(
            F.lit("year").alias("kind"),
            F.col("v").cast("string").alias("value"),
            F.row_number().over(Window.orderBy("v")).cast("int").alias("position"),
        )
    )
    cats = (
        view.where(F.col("product_category_name_english").isNotNull())
        .select(F.col("product_category_name_english").alias("value"))
        .distinct()
        .select(
            F.lit("category").alias("kind"),
            "value",
            F.row_number().over(Window.orderBy("value")).cast("int").alias("position"),
        )
    )
    return years.unionByName(cats)


def revenue_labels(top: DataFrame, monthly: DataFrame) -> DataFrame:
    """Currency text for the top-category and monthly revenue rows."""
    rows = top.select(
        F.lit("category").alias("kind"), F.col("product_category_name_english").alias("label"), "revenue"
    ).unionByName(monthly.select(F.lit("month").alias("kind"), F.col("month_year").alias("label"), "revenue"))
    return rows.select(
        "kind",
        "label",
        "revenue",
        currency_text("revenue", 0).alias("amount_text"),
        millions_text("revenue").alias("millions_text"),
    )


def approx_distinct_customers(selection: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct people per purchase month (HyperLogLog++, relative error ``rsd``)."""
    return selection.groupBy("month_year").agg(
        F.approx_count_distinct("customer_unique_id", rsd=rsd).cast("double").alias("approx_customers")
    )


def preview_rows(selection: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` earliest rows (5 <= n <= 50), ties by the other report columns, numbered."""
    if not 5 <= int(n) <= 50:
        raise ValueError("n must lie between 5 and 50")
    cols = selection.columns
    ts = "order_purchase_timestamp"
    order = [F.col(c).asc_nulls_first() for c in [ts] + [c for c in cols if c != ts]]
    top = selection.orderBy(*order).limit(int(n))
    return _numbered(top, order).select("position", *cols)
