"""Reports that start from a stored fact give the same figures and read no raw table."""

import tempfile

import pytest

from orderlens.plans import jobs

from conftest import assert_same_rows


@pytest.fixture(scope="module")
def stored(spark, root):
    folder = tempfile.mkdtemp(prefix="orderlens-stored-")
    jobs.build_order_fact(spark, f"{root}/sf0.001", to=folder)
    return folder  # holds the fact and nothing else


@pytest.mark.parametrize(
    "name",
    ["report_from_stored_fact", "top_categories", "dashboard_rfm", "freight_by_state", "hist_price", "preview_rows"],
)
def test_reports_from_the_stored_fact(spark, root, stored, name):
    job = getattr(jobs, name)
    assert_same_rows(job(spark, stored).collect(), job(spark, f"{root}/sf0.001").collect())


def test_year_filter_prunes_the_stored_fact(spark, stored):
    plan = jobs.monthly_revenue(spark, stored, years=(2017,))._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan" in line]
    assert scans and all("order_fact.parquet" in s and "PartitionFilters: [isnotnull(year" in s for s in scans)


def test_figures_of_an_empty_selection(spark, stored):
    rows = jobs.report_from_stored_fact(spark, stored, years=(1999,)).collect()
    assert len(rows) == 6 and {(r["section"], r["value"]) for r in rows} == {("segment", 0.0)}


def test_figures_of_some_categories_keep_all_people(spark, stored):
    def people(**kw):
        return sum(r["value"] for r in jobs.report_from_stored_fact(spark, stored, **kw).where("section = 'segment'").collect())

    one = jobs.revenue_by_category(spark, stored).first()[0]
    few = jobs.report_from_stored_fact(spark, stored, categories=[one])
    assert [r["item"] for r in few.where("section = 'category'").collect()] == [one]
    assert people(categories=[one]) == people() > 0
