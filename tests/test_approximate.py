"""Approximate jobs stay inside their stated error bounds."""

import pytest

from orderlens.plans import jobs
from orderlens.plans.equivalent_sql import BASE_CTES

from conftest import duck

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_payment_quartiles_rank_bound(spark, root, folder):
    path = f"{root}/{folder}"
    row = jobs.approx_payment_quantiles(spark, path).first()
    con = duck(path)
    for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
        v = row[name]
        n, at_or_below, present = con.execute(
            f"WITH {BASE_CTES} SELECT COUNT(payment_value), "
            f"COUNT(*) FILTER (WHERE CAST(payment_value AS DOUBLE) <= {v!r}), "
            f"COUNT(*) FILTER (WHERE CAST(payment_value AS DOUBLE) = {v!r}) FROM fact"
        ).fetchall()[0]
        assert present > 0
        assert abs(at_or_below / n - p) <= 0.01


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_people_per_month_within_five_percent(spark, root, folder):
    path = f"{root}/{folder}"
    got = {r[0]: r[1] for r in jobs.approx_distinct_customers(spark, path).collect()}
    want = dict(
        duck(path)
        .execute(f"WITH {BASE_CTES} SELECT month_year, COUNT(DISTINCT customer_unique_id) FROM sel GROUP BY 1")
        .fetchall()
    )
    assert set(got) == set(want)
    for month, exact in want.items():
        assert abs(got[month] - exact) <= 0.05 * exact


def test_approximate_segments_mostly_agree(spark, root):
    path = f"{root}/sf0.01"
    exact = {r[0]: r[1] for r in jobs.rfm_table(spark, path).select("customer_unique_id", "Segment").collect()}
    approx = {
        r[0]: r[1] for r in jobs.approx_rfm_segments(spark, path).select("customer_unique_id", "Segment").collect()
    }
    assert set(exact) == set(approx)
    same = sum(exact[k] == approx[k] for k in exact)
    assert same >= 0.95 * len(exact)


def test_dashboard_refresh_stores_every_section(spark, root):
    rows = jobs.dashboard_refresh(spark, f"{root}/sf0.001").collect()
    sections = {r["section"]: r for r in rows}
    assert {"kpis", "top_categories", "monthly_revenue", "segment_summary", "correlation_matrix"} <= set(sections)
    assert sections["segment_summary"]["row_count"] == 6
    assert spark.read.parquet(sections["top_categories"]["path"]).count() == sections["top_categories"]["row_count"]
