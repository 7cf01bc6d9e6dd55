"""Replays and half-finished batches change nothing."""

import pytest
from pyspark.sql import functions as F

from orderlens.operators import cleaning, facts, reports
from orderlens.plans import jobs
from orderlens.sources import new_table_path
from orderlens.sources.tables import read_raw_table
from orderlens.streaming import fact_refresh, monthly_revenue
from orderlens.streaming.changelog import BatchLog


def test_uncommitted_attempts_are_invisible(spark):
    log = BatchLog(spark, new_table_path(spark, "log-test"))
    rows = spark.createDataFrame([("a", 1)], "k string, v int")
    log.append("t", rows, 0, "attempt-half-written")
    assert log.read("t", "k string, v int").count() == 0
    log.append("t", rows, 0, "attempt-done")
    log.commit(0, "attempt-done")
    log.append("t", rows, 0, "attempt-replayed")
    log.commit(0, "attempt-replayed")
    got = log.read("t", "k string, v int").collect()
    assert [(r["k"], r["v"], r["batch_id"]) for r in got] == [("a", 1, 0)]


def _merged(spark, folder, part, parts):
    orders = read_raw_table(spark, folder, "order_headers")
    payments = read_raw_table(spark, folder, "order_payments")
    merged = monthly_revenue.merged_stream(orders, payments)
    return merged.where(F.pmod(F.xxhash64("order_id", "kind"), F.lit(parts)) == part)


def test_monthly_revenue_batches_replayed_and_interrupted(spark, root):
    folder = f"{root}/sf0.001"
    state = new_table_path(spark, "revenue-replay")
    log = BatchLog(spark, state)
    parts = 3
    # Batch 1 starts, writes part of its rows, and stops before committing.
    log.append("pairs", spark.createDataFrame([("x", "2017-01")], "order_id string, month_year string"), 1, "lost")
    for b in range(parts):
        monthly_revenue.process_batch(log, _merged(spark, folder, b, parts), b)
    monthly_revenue.process_batch(log, _merged(spark, folder, 0, parts), 0)
    got = sorted(tuple(r) for r in monthly_revenue.current_monthly_revenue(spark, state).collect())
    want = sorted(tuple(r) for r in jobs.order_grain_revenue(spark, folder, years=()).collect())
    assert got == want


def test_monthly_revenue_counts_repeats_as_the_batch_report_does(spark, root):
    folder = f"{root}/sf0.001"
    orders = read_raw_table(spark, folder, "order_headers")
    payments = read_raw_table(spark, folder, "order_payments")
    # Made up for the test: types go missing, and a receipt tells some equal payments apart.
    payments = payments.withColumn("payment_type", F.when(F.col("payment_value") > 100, F.col("payment_type")))
    again = payments.withColumn("receipt", F.when(F.col("payment_sequential") == 1, F.lit("second")))
    payments = payments.withColumn("receipt", F.lit(None).cast("string"))
    log = BatchLog(spark, new_table_path(spark, "revenue-repeats"))
    for b, arriving in enumerate([payments, again, payments]):
        monthly_revenue.process_batch(log, monthly_revenue.merged_stream(orders, arriving), b)
    got = sorted(tuple(r) for r in monthly_revenue.current_monthly_revenue(spark, log.root).collect())
    totals = reports.order_totals(payments.unionByName(again).unionByName(payments))
    want = reports.order_grain_revenue(cleaning.clean_orders(orders), totals, years=())
    assert got == sorted(tuple(r) for r in want.collect())


def test_fact_refresh_replay_equals_batch_fact(spark, root):
    folder = f"{root}/sf0.001"
    state = new_table_path(spark, "refresh-replay")
    parts = 3
    batches = []
    for b in range(parts):
        batch = {}
        for t in fact_refresh.FACT_INPUTS:
            df = spark.read.parquet(f"{folder}/{t}.parquet")
            key = F.xxhash64(*[F.col(c) for c in df.columns])
            batch[t] = df.where(F.pmod(key, F.lit(parts)) == (b + len(t)) % parts)
        batches.append(batch)
    for b, batch in enumerate(batches):
        fact_refresh.refresh_fact(spark, state, batch, b)
    fact_refresh.refresh_fact(spark, state, batches[2], 2)
    refreshed = fact_refresh.current_fact(spark, state)
    batch_fact = jobs.order_fact(spark, folder)
    assert refreshed.exceptAll(batch_fact).count() == 0
    assert batch_fact.exceptAll(refreshed).count() == 0


def test_fact_refresh_out_of_order_with_publications(spark, root):
    folder = f"{root}/odd"
    state = new_table_path(spark, "refresh-order")

    def batch(b, tables=fact_refresh.FACT_INPUTS):
        out = {}
        for t in tables:
            df = spark.read.parquet(f"{folder}/{t}.parquet")
            out[t] = df.where(F.pmod(F.xxhash64(*df.columns), F.lit(3)) == (b + len(t)) % 3)
        return out

    def same(a, b):
        return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

    fact_refresh.refresh_fact(spark, state, batch(2), 2)
    fact_refresh.publish_fact(spark, state)
    fact_refresh.refresh_fact(spark, state, batch(0), 0)
    # The last batch's dimension rows arrive on their own, after its orders.
    dimensions = ("customers", "products", "category_translation")
    fact_refresh.refresh_fact(spark, state, batch(1, fact_refresh.ORDER_KEYED), 7)
    fact_refresh.refresh_fact(spark, state, batch(1, dimensions), 1)
    want = jobs.order_fact(spark, folder)
    assert same(fact_refresh.current_fact(spark, state), want)
    published = fact_refresh.publish_fact(spark, state)
    assert same(published, want)
    assert same(fact_refresh.current_fact(spark, state), want)


def test_fact_refresh_rebuilds_changed_orders_once(spark, root, monkeypatch):
    folder, state = f"{root}/sf0.001", new_table_path(spark, "refresh-once")
    build, builds = facts.build_order_fact, []
    monkeypatch.setattr(facts, "build_order_fact", lambda *tables: builds.append(1) or build(*tables))
    tables = {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in fact_refresh.FACT_INPUTS}
    payments = tables.pop("order_payments")
    # The payments change every order that the first batch brought.
    fact_refresh.refresh_fact(spark, state, tables, 0)
    fact_refresh.refresh_fact(spark, state, {"order_payments": payments}, 1)
    first = fact_refresh.publish_fact(spark, state)
    assert len(builds) == 1
    # Another payment, made up for the test, changes one order; the others keep their rows.
    one = first.select("order_id").orderBy("order_id").first()["order_id"]
    again = payments.where(F.col("order_id") == one).limit(1).withColumn("payment_sequential", F.lit(99))
    fact_refresh.refresh_fact(spark, state, {"order_payments": again}, 2)
    second = fact_refresh.publish_fact(spark, state)
    assert spark.read.parquet(f"{state}/changed/*").count() == 1
    assert {r["order_id"] for r in second.exceptAll(first).select("order_id").collect()} == {one}
    assert first.exceptAll(second).count() == 0


def test_unreadable_log_is_not_taken_for_an_empty_one(spark, tmp_path):
    (tmp_path / "commits").mkdir()
    (tmp_path / "commits" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception):
        BatchLog(spark, str(tmp_path)).last_position()
