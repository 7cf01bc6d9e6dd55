"""Plan shapes: no Python in the plans, pruned scans, pushed filters, no global windows."""

import os
import re
import tempfile

import pytest

from orderlens.operators import facts
from orderlens.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name", ["top_categories", "dashboard_kpis", "hist_price", "correlation_matrix", "data_quality_audit"]
)
def test_no_python_in_plans(spark, root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{root}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_unused_columns_are_pruned_at_the_scan(spark, root):
    plan = _plan(jobs.top_categories(spark, f"{root}/sf0.001"))
    scans = [line for line in plan.split("\n") if "FileScan" in line]
    reviews = [line for line in scans if "order_reviews.parquet" in line]
    assert reviews and all("review_comment_message" not in line for line in reviews)
    customers = [line for line in scans if "customers.parquet" in line]
    assert customers and all("customer_zip_code_prefix" not in line for line in customers)


def test_year_filter_prunes_stored_fact(spark, root):
    path = os.path.join(tempfile.mkdtemp(prefix="orderlens-fact-"), "fact")
    jobs.order_fact(spark, f"{root}/sf0.001").write.partitionBy("year").parquet(path)
    sel = facts.fact_selection(facts.report_view(spark.read.parquet(path)), (2017,))
    plan = _plan(sel)
    assert "PartitionFilters: [isnotnull(year" in plan and "2017" in plan
    assert sel.count() == jobs.selection(spark, f"{root}/sf0.001", (2017,)).count()


def test_person_scores_use_no_window(spark, root):
    plan = _plan(jobs.rfm_table(spark, f"{root}/sf0.001"))
    assert "Window" not in plan


def _final_scans(df, table: str) -> list[str]:
    """Scans of ``table`` in the plan that ran; a reused shuffle counts once."""
    df.collect()
    plan = _plan(df).split("== Initial Plan ==")[0]
    return [line for line in plan.split("\n") if "FileScan" in line and f"{table}.parquet" in line]


@pytest.mark.parametrize("name", ["top_cities", "payment_type_counts"])
def test_reports_read_orders_and_items_once(spark, root, name):
    # Without broadcasts, as on large tables.
    sizes = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for s in sizes:
        spark.conf.set(s, "-1")
    try:
        report = getattr(jobs, name)(spark, f"{root}/sf0.001")
        orders = _final_scans(report, "order_headers")
        items = _final_scans(report, "order_items")
    finally:
        for s in sizes:
            spark.conf.unset(s)
    # Orders without an id are read apart, by a filter that file statistics answer.
    assert len([s for s in orders if ",IsNull(order_id)" not in s.replace(" ", "")]) == 1, orders
    assert len(items) == 1


def test_fact_reads_and_moves_each_table_once(spark, root):
    sizes = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for s in sizes:
        spark.conf.set(s, "-1")
    try:
        fact = jobs.order_fact(spark, f"{root}/sf0.001")
        scans = {t: len(_final_scans(fact, t)) for t in jobs.FACT_TABLES}
        plan = _plan(fact).split("== Initial Plan ==")[0]
    finally:
        for s in sizes:
            spark.conf.unset(s)
    assert scans == dict.fromkeys(jobs.FACT_TABLES, 1)
    # Orders, items, payments and reviews each meet by order after one shuffle.
    by_order = [line for line in plan.split("\n") if re.search(r"Exchange hashpartitioning\(order_id#\d+, \d+\)", line)]
    assert len(by_order) == 4, by_order


def test_audit_reads_each_table_once(spark, root):
    audit = jobs.data_quality_audit(spark, f"{root}/sf0.001")
    for table in ("order_headers", "order_items", "order_payments", "order_reviews", "customers", "products"):
        assert len(_final_scans(audit, table)) == 1, table
