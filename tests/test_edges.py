"""Empty selections, and the report view read back from the CSV export."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from orderlens.operators import distributions, facts, reports, rfm
from orderlens.plans import jobs
from orderlens.sources.csv_io import export_csv


def test_empty_selection_gives_no_rows(spark, root):
    folder = f"{root}/sf0.001"
    assert jobs.dashboard_kpis(spark, folder, years=(1999,)).count() == 0
    assert jobs.peak_month(spark, folder, years=(1999,)).count() == 0
    assert jobs.monthly_revenue_stats(spark, folder, years=(1999,)).count() == 0
    assert jobs.top_categories(spark, folder, years=(1999,)).count() == 0
    sel = jobs.selection(spark, folder, (1999,))
    assert distributions.histogram(sel, "price", 10).count() == 0
    people = rfm.rfm_segments(rfm.fact_grain_rfm_input(sel))
    assert people.count() == 0
    assert rfm.champions_kpi(people).count() == 0
    assert rfm.largest_segment(people).count() == 0
    assert [r["customers"] for r in rfm.segment_counts(people).collect()] == [0] * 6


def test_category_filter_drops_null_categories(spark, root):
    folder = f"{root}/sf0.001"
    view = jobs.report_rows(spark, folder)
    some = [r[0] for r in view.where(F.col("product_category_name_english").isNotNull()).select(
        "product_category_name_english").distinct().limit(2).collect()]
    sel = facts.fact_selection(view, (), some)
    assert sel.where(F.col("product_category_name_english").isNull()).count() == 0
    assert set(r[0] for r in sel.select("product_category_name_english").distinct().collect()) <= set(some)


def test_report_view_from_csv_export_equals_parquet(spark, root):
    folder = f"{root}/sf0.001"
    fact = jobs.order_fact(spark, folder)
    out = os.path.join(tempfile.mkdtemp(prefix="orderlens-export-"), "fact")
    export_csv(fact, out)
    from_csv = jobs.read_report_view(spark, out, "csv")
    from_plan = facts.report_view(fact)
    assert from_csv.columns == facts.REPORT_COLUMN_NAMES
    assert from_csv.exceptAll(from_plan).count() == 0 and from_plan.exceptAll(from_csv).count() == 0


def test_report_view_derives_missing_time_columns_and_rejects_bad_numbers(spark):
    rows = spark.createDataFrame(
        [("o1", "2017-03-04 05:06:07", "12.50"), ("o2", "2018-12-31 23:00:00", "oops")],
        "order_id string, order_purchase_timestamp string, payment_value string",
    )
    view = facts.report_view(rows)
    assert view.columns == ["order_id", "order_purchase_timestamp", "payment_value", "year", "month_year", "purchase_hour"]
    first = view.where(F.col("order_id") == "o1").first()
    assert (first["year"], first["month_year"], first["purchase_hour"], first["payment_value"]) == (2017, "2017-03", 5, 12.5)
    with pytest.raises(Exception):
        view.collect()


def test_top_n_limits(spark, root):
    by_cat = jobs.revenue_by_category(spark, f"{root}/sf0.001")
    with pytest.raises(ValueError):
        reports.top_categories(by_cat, 4)
    ranked = reports.top_categories(by_cat, 5).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == [1, 2, 3, 4, 5]
    assert all(a["revenue"] >= b["revenue"] for a, b in zip(ranked, ranked[1:]))
