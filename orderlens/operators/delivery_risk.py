"""The risk that an order arrives after its promised date, judged when it is placed.

A logistic regression learns from delivered orders. It sees what is known at purchase: how long
the delivery may take, what is in the parcel, how it is paid, and how fast its sellers and its
route used to be. Speeds come from one half of the past orders and the model from the other, so
that no order explains itself; orders scored later use the same stored speeds.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.columns import delivery_accuracy
from orderlens.operators.cleaning import clean_orders, drop_repeats
from orderlens.sources.store import new_table_path, write_parquet

FEATURES = ["promised", "log_promised", "slack", "units", "price", "freight", "weight", "bank_slip"]
MINUTES_PER_DAY = 24 * 60.0
# A seller or route counts as average until it has about this many deliveries.
PRIOR_DELIVERIES = 20
PURCHASE_COLUMNS = ["order_purchase_timestamp", "order_estimated_delivery_date", "customer_id"]


def _minutes(start: str, end: str):
    return F.timestamp_diff("MINUTE", F.col(start), F.col(end))


def _one_row_each(orders: DataFrame, *more: str) -> DataFrame:
    """One row per order_id; of differing rows the one purchased first."""
    first = F.min(F.struct(*PURCHASE_COLUMNS, *more)).alias("first")
    return orders.groupBy("order_id").agg(first).select("order_id", "first.*")


def _parcel_sellers(tables: dict[str, DataFrame]) -> DataFrame:
    """Each order's different sellers and their states."""
    sold = tables["order_items"].select("order_id", "seller_id").distinct()
    return sold.join(tables["sellers"].select("seller_id", "seller_state"), "seller_id")


def _with_state(orders: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    return orders.join(tables["customers"].select("customer_id", "customer_state"), "customer_id", "left")


def _days_from_average(deliveries: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Days by which deliveries of a key exceed the overall mean, drawn to 0 for rare keys."""
    overall = deliveries.agg(F.try_divide(F.sum("minutes"), F.count("*")).alias("mean"))
    gap = (F.col("total") - F.col("n") * F.col("mean")) / (F.col("n") + PRIOR_DELIVERIES) / MINUTES_PER_DAY
    sums = deliveries.groupBy(*keys).agg(F.sum("minutes").alias("total"), F.count("*").alias("n"))
    return sums.crossJoin(F.broadcast(overall)).select(*keys, gap.alias(name))  # one row


def purchase_features(
    orders: DataFrame, tables: dict[str, DataFrame], by_seller: DataFrame, by_route: DataFrame
) -> DataFrame:
    """``orders`` with ``FEATURES``: measures known at purchase, none of them null."""
    parcel = (
        drop_repeats(tables["order_items"])
        .join(tables["products"].select("product_id", "product_weight_g"), "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("units"),
            F.sum("price").alias("price"),
            F.sum("freight_value").alias("freight"),
            F.sum(F.col("product_weight_g").cast("decimal(18,3)")).alias("weight"),
        )
    )
    payment = tables["order_payments"].groupBy("order_id").agg(
        F.max((F.col("payment_type") == "bank_slip").cast("double")).alias("bank_slip")
    )
    # The slowest seller decides when the order is complete.
    delay = (
        _with_state(orders, tables)
        .join(_parcel_sellers(tables), "order_id")
        .join(by_seller, "seller_id", "left")
        .join(by_route, ["seller_state", "customer_state"], "left")
        .groupBy("order_id")
        .agg(F.max(F.coalesce("seller_days", F.lit(0.0)) + F.coalesce("route_days", F.lit(0.0))).alias("delay"))
    )
    promised = _minutes("order_purchase_timestamp", "order_estimated_delivery_date") / MINUTES_PER_DAY

    def size(column: str):
        return F.log1p(F.greatest(F.coalesce(F.col(column).cast("double"), F.lit(0.0)), F.lit(0.0))).alias(column)

    return (
        orders.join(parcel, "order_id", "left")
        .join(payment, "order_id", "left")
        .join(delay, "order_id", "left")
        .withColumn("promised", promised)
        .select(
            *orders.columns,
            "promised",
            F.log1p(F.greatest("promised", F.lit(0.0))).alias("log_promised"),
            (F.col("promised") - F.coalesce("delay", F.lit(0.0))).alias("slack"),
            *map(size, ["units", "price", "freight", "weight"]),
            F.coalesce("bank_slip", F.lit(0.0)).alias("bank_slip"),
        )
    )


def learn(tables: dict[str, DataFrame], before: str) -> str:
    """Learn from orders purchased and delivered before a date; return the stored model's folder.

    Orders that have a row from that date on are left out, since they are still to be scored.
    Raises ``ValueError`` when there is no order to learn from.
    """
    orders = tables["order_headers"]
    spark = orders.sparkSession
    until = F.lit(before).cast("timestamp_ntz")
    newer = orders.where(F.col("order_purchase_timestamp") >= until).select("order_id")
    past = clean_orders(orders).where(
        (F.col("order_purchase_timestamp") < until) & (F.col("order_delivered_customer_date") < until)
    )
    past = _one_row_each(past.join(newer, "order_id", "left_anti"), "order_delivered_customer_date")
    for_speed = F.pmod(F.xxhash64("order_id"), F.lit(2)) == 0
    deliveries = _with_state(past.where(for_speed), tables).join(_parcel_sellers(tables), "order_id").select(
        "seller_id",
        "seller_state",
        "customer_state",
        _minutes("order_purchase_timestamp", "order_delivered_customer_date").alias("minutes"),
    )
    folder = new_table_path(spark, "delivery_risk_model")
    by_seller = write_parquet(_days_from_average(deliveries, ["seller_id"], "seller_days"), f"{folder}/sellers")
    by_route = write_parquet(
        _days_from_average(deliveries, ["seller_state", "customer_state"], "route_days"), f"{folder}/routes"
    )
    examples = purchase_features(past.where(~for_speed), tables, by_seller, by_route).select(
        *FEATURES, (delivery_accuracy() < 0).cast("double").alias("label")
    )
    examples = write_parquet(examples, f"{folder}/examples")
    if examples.isEmpty():
        raise ValueError(f"no orders purchased and delivered before {before}")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    Pipeline(stages=[assembler, LogisticRegression(regParam=0.001)]).fit(examples).write().save(f"{folder}/model")
    return folder


def score(spark: SparkSession, folder: str, orders: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """``late_risk`` from 0 to 1 for each order_id of ``orders``, by the model stored in ``folder``.

    Risks are rounded to nine decimals, below which sums depend on the order of rows.
    """
    by_seller, by_route = (spark.read.parquet(f"{folder}/{t}") for t in ("sellers", "routes"))
    rows = purchase_features(_one_row_each(orders), tables, by_seller, by_route)
    scored = PipelineModel.load(f"{folder}/model").transform(rows)
    return scored.select("order_id", F.round(vector_to_array("probability")[1], 9).alias("late_risk"))
