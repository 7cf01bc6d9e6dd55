"""Paid revenue per purchase month of delivered orders, kept current as orders and payments
stream in.

The order and payment export streams are merged into one stream, so that one checkpoint
orders them. Each micro-batch (``foreachBatch``) keeps what is new against what earlier
batches stored:

* new (order, month) pairs of cleaned orders, and new distinct payment rows (whole-row repeats
  arriving later are dropped against the stored rows; null equals null, and rows that differ
  only in a column beyond the declared ones are different payments);
* the revenue change of each month: a new pair brings its order's whole total (payments
  stored earlier or arriving now), and a new payment of an order whose pair is already stored
  adds its value; an order counts once in a month, when it is first both known and paid.

The changes go to a ``BatchLog``; the current result is their sum per month. Late rows need no
watermark: a payment arriving before its order waits in the stored payments, and an order
arriving months late still counts in its purchase month. Each batch reads only the folders that hold
the orders it mentions, and a replayed batch is ignored by readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions.columns import month_key
from orderlens.operators.cleaning import delivered_orders
from orderlens.sources.schemas import column_names
from orderlens.streaming.changelog import BatchLog, parts_of
from orderlens.streaming.sources import export_stream

MONEY = "decimal(18,2)"
PAIR_SCHEMA = "order_id string, month_year string"
PAYMENT_TYPES = [
    ("payment_sequential", "int"),
    ("payment_type", "string"),
    ("payment_installments", "int"),
    ("payment_value", "decimal(18,2)"),
    ("further", "string"),  # digest of all columns beyond the declared ones; null without any
]
PAYMENT_COLUMNS = ["order_id", *[c for c, _ in PAYMENT_TYPES]]
PAYMENT_SCHEMA = "order_id string, " + ", ".join(f"{c} {t}" for c, t in PAYMENT_TYPES)
DELTA_SCHEMA = "month_year string, revenue decimal(28,2), orders bigint"


def merged_stream(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Cleaned order pairs and payment rows as one stream with a ``kind`` column."""
    pairs = delivered_orders(orders).select(
        F.lit("order").alias("kind"),
        "order_id",
        month_key().alias("month_year"),
        *[F.lit(None).cast(t).alias(c) for c, t in PAYMENT_TYPES],
    )
    declared = column_names("order_payments")
    others = [F.col(f"`{c}`") for c in payments.columns if c not in declared]
    further = F.sha2(F.to_json(F.struct(*others)), 256) if others else F.lit(None).cast("string")
    pays = payments.select(
        F.lit("payment").alias("kind"),
        "order_id",
        F.lit(None).cast("string").alias("month_year"),
        *[F.col(c) for c in declared if c != "order_id"],
        further.alias("further"),
    )
    return pairs.unionByName(pays)


def process_batch(log: BatchLog, batch: DataFrame, batch_id: int) -> None:
    """Store one micro-batch's new pairs and payments and its revenue changes per month."""
    if log.is_committed(batch_id):
        return
    arriving = batch.where(F.col("order_id").isNotNull()).persist()
    known = None
    try:
        attempt = log.new_attempt()
        touched = arriving.select("order_id").distinct()
        parts = parts_of(touched)

        def stored(table: str, schema: str, kind: str) -> DataFrame:
            rows = log.read(table, schema, other_than=batch_id, parts=parts).drop("batch_id", "position")
            return rows.withColumn("kind", F.lit(kind))

        old = stored("payments", PAYMENT_SCHEMA, "payment").unionByName(
            stored("pairs", PAIR_SCHEMA, "order"), allowMissingColumns=True
        )
        # Each different row of the orders concerned once, new unless it was stored before.
        known = (
            arriving.withColumn("new", F.lit(True))
            .unionByName(old.join(touched, "order_id", "left_semi").withColumn("new", F.lit(False)))
            .groupBy(*arriving.columns)
            .agg(F.min("new").alias("new"))
            .persist()
        )
        pairs, pays = known.where(F.col("kind") == "order"), known.where(F.col("kind") == "payment")
        log.append("pairs", pairs.where("new").select("order_id", "month_year"), batch_id, attempt, by_order=True)
        log.append("payments", pays.where("new").select(*PAYMENT_COLUMNS), batch_id, attempt, by_order=True)

        totals = pays.groupBy("order_id").agg(
            F.sum(F.when(~F.col("new"), F.col("payment_value"))).alias("t_old"),
            F.sum(F.when(F.col("new"), F.col("payment_value"))).alias("t_new"),
        )
        none = F.lit(0).cast(MONEY)
        deltas = (
            pairs.join(totals, "order_id")
            .where(F.col("new") | F.col("t_new").isNotNull())
            .select(
                "month_year",
                (F.when(F.col("new"), F.coalesce("t_old", none)).otherwise(none) + F.coalesce("t_new", none)).alias("revenue"),
                F.when(F.col("new") | F.col("t_old").isNull(), 1).otherwise(0).cast("bigint").alias("orders"),
            )
            .groupBy("month_year")
            .agg(F.sum("revenue").cast("decimal(28,2)").alias("revenue"), F.sum("orders").alias("orders"))
        )
        log.append("deltas", deltas, batch_id, attempt)
        log.commit(batch_id, attempt)
    finally:
        if known is not None:
            known.unpersist()
        arriving.unpersist()


def start_monthly_revenue(
    spark: SparkSession,
    orders_folder: str,
    payments_folder: str,
    state: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = 1,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the stream over the order and payment export folders.

    ``state`` holds the stored pairs, payments and monthly changes; ``checkpoint`` the
    stream's offsets.
    """
    orders = export_stream(spark, orders_folder, "order_headers", max_files_per_trigger=max_files_per_trigger)
    payments = export_stream(spark, payments_folder, "order_payments", max_files_per_trigger=max_files_per_trigger)
    log = BatchLog(spark, state)
    writer = (
        merged_stream(orders, payments)
        .writeStream.foreachBatch(lambda df, bid: process_batch(log, df, bid))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def current_monthly_revenue(spark: SparkSession, state: str) -> DataFrame:
    """Revenue and paid orders per month from the committed changes."""
    deltas = BatchLog(spark, state).read("deltas", DELTA_SCHEMA)
    return (
        deltas.groupBy("month_year")
        .agg(F.sum("revenue").cast("double").alias("revenue"), F.sum("orders").cast("bigint").alias("orders"))
        .where(F.col("orders") > 0)
    )
