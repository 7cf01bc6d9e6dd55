"""Tables that look for causes: of one-star reviews, of slow revenue, of weak sellers, and of
buyers who don't return.

Measures of different grain (items, payments, reviews, order rows) are each summed by order
before they meet, so no join multiplies another table's rows and a busy order costs one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import delivery_accuracy
from orderlens.operators.cleaning import drop_repeats

MONEY = "decimal(18,2)"
# A longest run of letters and combining marks that starts with a letter.
WORD = r"\p{L}[\p{L}\p{M}]*"


def _percent(part, whole):
    """``part`` of ``whole`` in percent; null when there is no whole."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


def review_scores(order_reviews: DataFrame) -> DataFrame:
    """Sum and number of the review scores of each order."""
    return order_reviews.groupBy("order_id").agg(
        F.sum("review_score").alias("score_sum"), F.count("review_score").alias("scores")
    )


def comment_words(*columns: str):
    """The different words of some text columns, lower-cased; accents count, digits, punctuation
    and emoji separate words."""
    found = F.regexp_extract_all(F.concat_ws("\n", *columns), F.lit(WORD), F.lit(0))
    return F.array_distinct(F.transform(found, F.lower))


def one_star_causes(
    orders_clean: DataFrame, order_items: DataFrame, products_clean: DataFrame, order_reviews: DataFrame
) -> DataFrame:
    """For late and punctual delivery, each category and each word of the comment: how many
    scored reviews of delivered orders come with it, and how many of them give one star.

    A review counts once for an item, however often it occurs there. Reviews keep their repeats.
    """
    late = orders_clean.groupBy("order_id").agg(F.max(delivery_accuracy() < 0).alias("late"))
    # One entry a category at most, so the sets stay as small as the category lookup.
    categories = (
        order_items.select("order_id", "product_id")
        .join(products_clean.select("product_id", "product_category_name_english"), "product_id")
        .groupBy("order_id")
        .agg(F.collect_set("product_category_name_english").alias("categories"))
    )
    reviews = (
        order_reviews.where(F.col("review_score").isNotNull()).join(late, "order_id").join(categories, "order_id", "left")
    )

    def named(factor: str, items):
        return F.transform(items, lambda x: F.struct(F.lit(factor).alias("factor"), x.alias("item")))

    found = F.concat(
        named("delivery", F.array(F.when(F.col("late"), F.lit("late")).otherwise(F.lit("on_time")))),
        named("category", F.coalesce("categories", F.array().cast("array<string>"))),
        named("word", comment_words("review_comment_title", "review_comment_message")),
    )
    counted = (
        reviews.select("review_score", F.explode(found).alias("found"))
        .groupBy("found.factor", "found.item")
        .agg(F.count("*").alias("reviews"), F.count_if(F.col("review_score") == 1).alias("one_star"))
    )
    return counted.withColumn("one_star_pct", _percent(F.col("one_star"), F.col("reviews")))


def revenue_slowdown(
    orders_clean: DataFrame, totals: DataFrame, order_reviews: DataFrame, customers: DataFrame
) -> DataFrame:
    """Per calendar quarter: orders, revenue and its change, new buyers, late share and reviews.

    Changes compare with the quarter before and the one a year before; they are null where that
    quarter has no orders or no positive revenue, so gaps stay gaps.
    """
    ts = F.col("order_purchase_timestamp")
    quarter = F.year(ts) * 4 + F.quarter(ts) - 1
    by_order = orders_clean.groupBy(quarter.alias("q"), "order_id").agg(
        F.count("*").alias("rows"), F.count_if(delivery_accuracy() < 0).alias("late")
    )
    quarters = (
        by_order.join(totals.select("order_id", "order_total"), "order_id", "left")
        .join(review_scores(order_reviews), "order_id", "left")
        .groupBy("q")
        .agg(
            F.count("*").alias("orders"),
            F.coalesce(F.sum("order_total"), F.lit(0)).cast("double").alias("revenue"),
            _percent(F.sum("late"), F.sum("rows")).alias("late_pct"),
            F.try_divide(F.sum("score_sum").cast("double"), F.sum("scores")).alias("mean_review_score"),
        )
    )
    newcomers = (
        orders_clean.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
        .groupBy("customer_unique_id")
        .agg(F.min(quarter).alias("q"))
        .groupBy("q")
        .agg(F.count("*").alias("new_people"))
    )
    by_time = Window.orderBy("q")  # a few rows: one a quarter

    def change(back: int):
        before = F.max("revenue").over(by_time.rangeBetween(-back, -back))
        return F.when(before > 0, (F.col("revenue") - before) / before * 100.0)

    return quarters.join(newcomers, "q", "left").select(
        F.format_string("%04d-Q%d", F.floor(F.col("q") / 4), F.col("q") % 4 + 1).alias("quarter"),
        "orders",
        "revenue",
        change(1).alias("change_pct"),
        change(4).alias("year_change_pct"),
        F.coalesce("new_people", F.lit(0)).cast("bigint").alias("new_people"),
        "late_pct",
        "mean_review_score",
    )


def seller_scorecard(
    orders_clean: DataFrame, order_items: DataFrame, order_reviews: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Every seller's delivered orders, units, revenue, late hand-overs and mean review score.

    A review counts once for each seller of its order. Sellers without sales have zeros, and
    shares and means over nothing are null.
    """
    carrier, deadline = F.col("order_delivered_carrier_date"), F.col("shipping_limit_date")
    sales = orders_clean.select("order_id", "order_delivered_carrier_date").join(drop_repeats(order_items), "order_id")
    by_order = sales.groupBy("seller_id", "order_id").agg(
        F.count("*").alias("units"),
        F.sum("price").alias("revenue"),
        F.count(carrier).alias("handed"),
        F.count_if(carrier > deadline).alias("late"),
    )
    scored = (
        by_order.join(review_scores(order_reviews), "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum("units").alias("units"),
            F.sum("revenue").alias("item_revenue"),
            _percent(F.sum("late"), F.sum("handed")).alias("late_handover_pct"),
            F.try_divide(F.sum("score_sum").cast("double"), F.sum("scores")).alias("mean_review_score"),
        )
    )
    return sellers.select("seller_id", "seller_state").join(scored, "seller_id", "full").select(
        "seller_id",
        "seller_state",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.col("item_revenue").cast("double"), F.lit(0.0)).alias("item_revenue"),
        "late_handover_pct",
        "mean_review_score",
    )


def repeat_purchase_cohorts(orders_clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Of the people who first bought in a month, how many bought in each month since.

    A person's months are few, so they are gathered before the cohorts are counted.
    """
    ts = F.col("order_purchase_timestamp")
    people = (
        orders_clean.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
        .groupBy("customer_unique_id")
        .agg(F.collect_set(F.year(ts) * 12 + F.month(ts) - 1).alias("months"))
    )
    active = (
        people.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
        .groupBy("cohort", (F.col("month") - F.col("cohort")).cast("int").alias("months_since"))
        .agg(F.count("*").alias("active_people"))
    )
    cohort_people = F.max(F.when(F.col("months_since") == 0, F.col("active_people"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_people", cohort_people).select(
        F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1).alias("cohort_month"),
        "months_since",
        "active_people",
        "cohort_people",
        _percent(F.col("active_people"), F.col("cohort_people")).alias("retention_pct"),
    )
