"""Exploration tables over fact rows and delivered orders.

Counts here are fact-row counts: a payment repeats once per item and review row of its order,
as in the report. Null keys are left out of every grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import delivery_accuracy, month_key


def _ranked(df: DataFrame, order) -> DataFrame:
    # Used only on small grouped results (methods, states), so the window is bounded.
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def payment_type_counts(fact: DataFrame) -> DataFrame:
    counts = fact.where(F.col("payment_type").isNotNull()).groupBy("payment_type").agg(
        F.count("*").alias("row_count")
    )
    return _ranked(counts, [F.col("row_count").desc(), F.col("payment_type").asc()])


def hourly_activity(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("purchase_hour").isNotNull())
        .groupBy("purchase_hour")
        .agg(F.count("*").alias("row_count"))
        .select(F.col("purchase_hour").cast("int"), "row_count")
    )


def review_score_counts(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("review_score").isNotNull())
        .groupBy("review_score")
        .agg(F.count("*").alias("row_count"))
        .select(F.col("review_score").cast("int"), "row_count")
    )


def freight_by_state(fact: DataFrame) -> DataFrame:
    means = fact.where(F.col("customer_state").isNotNull()).groupBy("customer_state").agg(
        (F.sum(F.col("freight_value").cast("decimal(18,2)")).cast("double") / F.count("freight_value")).alias(
            "mean_freight"
        )
    )
    return _ranked(means, [F.col("mean_freight").desc_nulls_last(), F.col("customer_state").asc()])


def top_cities(fact: DataFrame, n: int = 10) -> DataFrame:
    order = [F.col("row_count").desc(), F.col("customer_city").asc()]
    counts = fact.where(F.col("customer_city").isNotNull()).groupBy("customer_city").agg(
        F.count("*").alias("row_count")
    )
    top = counts.orderBy(*order).limit(int(n))
    return _ranked(top, order).select("position", "customer_city", "row_count")


def delivery_rows(orders_clean: DataFrame) -> DataFrame:
    return orders_clean.withColumn("delivery_accuracy", delivery_accuracy())


def delivery_performance_by_state(orders_clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state: delivered order rows, mean days ahead of the estimate, late share."""
    rows = delivery_rows(orders_clean).join(
        customers.select("customer_id", "customer_state"), "customer_id", "inner"
    )
    late = F.col("delivery_accuracy") < 0
    return (
        rows.where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(
            F.count("*").alias("orders"),
            (F.sum("delivery_accuracy").cast("double") / F.count("delivery_accuracy")).alias("mean_accuracy"),
            F.count_if(late).alias("late_orders"),
        )
        .withColumn("late_pct", F.col("late_orders").cast("double") / F.col("orders") * F.lit(100.0))
    )


def late_delivery_by_month(orders_clean: DataFrame) -> DataFrame:
    """Per purchase month: delivered order rows, how many arrived late, and the late share."""
    rows = delivery_rows(orders_clean).withColumn("month_year", month_key())
    return (
        rows.groupBy("month_year")
        .agg(F.count("*").alias("orders"), F.count_if(F.col("delivery_accuracy") < 0).alias("late_orders"))
        .withColumn("late_pct", F.col("late_orders").cast("double") / F.col("orders") * F.lit(100.0))
    )


def freight_subsidy_categories(fact: DataFrame, above: float = 30.0, below: float = 100.0) -> DataFrame:
    """Categories whose freight takes more than ``above`` percent of the price, on the mean of their
    fact rows; rows at ``below`` percent or more are left out as outliers."""
    rows = fact.where(F.col("product_category_name_english").isNotNull() & (F.col("shipping_ratio") < below))
    means = rows.groupBy("product_category_name_english").agg(
        F.avg("shipping_ratio").alias("mean_shipping_ratio"), F.count("*").alias("row_count")
    )
    return means.where(F.col("mean_shipping_ratio") > above)
