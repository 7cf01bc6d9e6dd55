"""Orders per exact status, kept current as order rows stream in.

Each micro-batch (``foreachBatch``) is compared with the (status, order_id) pairs that earlier
ones stored: it adds the pairs that are new, however late a repeat arrives, and how many they are
per status. The current result is the sum per status. The pairs are stored in a ``BatchLog``, so
no executor holds them in memory between micro-batches, and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.streaming.changelog import BatchLog
from orderlens.streaming.sources import export_stream

PAIR = ["order_status", "order_id"]
PAIR_SCHEMA = "order_status string, order_id string"
COUNT_SCHEMA = "order_status string, orders bigint"


def process_batch(log: BatchLog, batch: DataFrame, batch_id: int) -> None:
    """Store one micro-batch's new pairs of status and order, and their number per status."""
    if log.is_committed(batch_id):
        return
    attempt = log.new_attempt()
    arriving = batch.where(F.col("order_status").isNotNull()).select(*PAIR, F.lit(True).alias("new"))
    seen = log.read("pairs", PAIR_SCHEMA, other_than=batch_id).select(*PAIR, F.lit(False).alias("new"))
    # The stored pairs come first: the union then runs with the log's session, whose adaptive
    # execution joins small partitions, and not with the stream's.
    pairs = seen.unionByName(arriving).groupBy(*PAIR).agg(F.min("new").alias("new"))
    log.append("pairs", pairs.where("new").select(*PAIR), batch_id, attempt)
    added = log.written("pairs", PAIR_SCHEMA, attempt).groupBy("order_status").agg(F.count("*").alias("orders"))
    log.append("counts", added, batch_id, attempt)
    log.commit(batch_id, attempt)


def start_status_counts(
    spark: SparkSession,
    orders_folder: str,
    output: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = 1,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the stream over the order export files in ``orders_folder``.

    ``output`` holds the stored pairs and counts, ``checkpoint`` the stream's offsets. With
    ``available_now`` the query processes every file present and stops; otherwise it runs on
    a ``processing_time`` trigger.
    """
    orders = export_stream(spark, orders_folder, "order_headers", max_files_per_trigger=max_files_per_trigger)
    log = BatchLog(spark, output)
    writer = (
        orders.select(*PAIR)
        .writeStream.foreachBatch(lambda df, bid: process_batch(log, df, bid))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def current_status_counts(spark: SparkSession, output: str) -> DataFrame:
    """Orders per status from the committed batches."""
    counts = BatchLog(spark, output).read("counts", COUNT_SCHEMA)
    return counts.groupBy("order_status").agg(F.sum("orders").alias("orders"))
