"""Status counts kept by a stream over export files that arrive in two waves."""

from datetime import datetime

from orderlens.sources import new_table_path
from orderlens.streaming import status_counts
from orderlens.streaming.changelog import BatchLog

T = datetime(2018, 1, 1, 10)
DDL = (
    "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
    "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
    "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz"
)


def _row(order_id, status):
    return (order_id, "c", status, T, None, None, None, T)


def test_status_counts_survive_a_restart_and_late_repeats(spark):
    root = new_table_path(spark, "status-stream-test")
    landing, out, ck = f"{root}/orders", f"{root}/out", f"{root}/checkpoint"
    first = [_row("o1", "delivered"), _row("o2", "delivered"), _row("o3", "Delivered"), _row("o4", None)]
    spark.createDataFrame(first, DDL).coalesce(1).write.parquet(landing)
    status_counts.start_status_counts(spark, landing, out, ck).awaitTermination()
    # The second wave repeats o1 and o3 exactly, and moves o2 to a second status.
    second = [_row("o1", "delivered"), _row("o3", "Delivered"), _row("o2", "shipped"), _row("o5", "delivered ")]
    spark.createDataFrame(second, DDL).coalesce(1).write.mode("append").parquet(landing)
    status_counts.start_status_counts(spark, landing, out, ck).awaitTermination()
    got = {r["order_status"]: r["orders"] for r in status_counts.current_status_counts(spark, out).collect()}
    assert got == {"delivered": 2, "Delivered": 1, "shipped": 1, "delivered ": 1}


def test_status_counts_keep_no_orders_in_executor_memory(spark):
    root = new_table_path(spark, "status-stream-memory")
    landing, out, ck = f"{root}/orders", f"{root}/out", f"{root}/checkpoint"
    # Made up for the test.
    spark.createDataFrame([_row("o1", "delivered"), _row("o2", "shipped")], DDL).coalesce(1).write.parquet(landing)
    stream = status_counts.start_status_counts(spark, landing, out, ck)
    stream.awaitTermination()
    assert all(p["stateOperators"] == [] for p in stream.recentProgress)
    # The same batch again, as after a stop before the stream noted its end, changes nothing.
    status_counts.process_batch(BatchLog(spark, out), spark.read.parquet(landing), 0)
    got = {r["order_status"]: r["orders"] for r in status_counts.current_status_counts(spark, out).collect()}
    assert got == {"delivered": 1, "shipped": 1}
