"""Jobs over a folder of raw order-system tables.

Each job takes the session and the folder holding the raw Parquet tables (``order_headers``,
``order_items``, ``order_payments``, ``order_reviews``, ``customers``, ``products``,
``sellers``, ``category_translation``) and returns a DataFrame. Jobs that store a table write
it under the shared folder named by ``spark.checkpoint.dir`` and return the stored copy.

Reports start from the fact table. Where the folder holds it as ``order_fact.parquet``, they read
that and no raw table, and a year filter prunes its ``year`` partitions; ``build_order_fact`` stores
it there when asked to. Otherwise they read the fact as a lazy plan over the raw tables, of which
Catalyst prunes the columns a report doesn't need.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import (
    baskets,
    cleaning,
    decisions,
    delivery_risk,
    distributions,
    exploration,
    facts,
    figures,
    integrity,
    investigations,
    profiling,
    reports,
    rfm,
)
from orderlens.operators.figures import CORRELATION_COLUMNS
from orderlens.sources import (
    RAW_TABLES,
    load_as_stored,
    load_raw_tables,
    new_table_path,
    read_if_stored,
    table_path,
    write_parquet,
)
from orderlens.sources.csv_io import export_csv, load_csv_tables

FACT_TABLES = (
    "order_headers",
    "order_items",
    "order_payments",
    "order_reviews",
    "customers",
    "products",
    "category_translation",
)
LOG = logging.getLogger("orderlens")


# --- building blocks ----------------------------------------------------------------------


def order_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's stored fact, or else the fact as a lazy plan over its raw tables."""
    stored = read_if_stored(spark, folder, "order_fact")
    return fact_from_tables(load_raw_tables(spark, folder, FACT_TABLES)) if stored is None else stored


def store_fact(fact: DataFrame, path: str | None = None) -> DataFrame:
    """Store a fact as Parquet partitioned by year, in a new folder unless ``path`` names one."""
    return write_parquet(fact, path or new_table_path(fact.sparkSession, "order_fact"), partition_by=["year"])


def ensure_stored_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's stored fact; one built from its raw tables and stored anew where it has none."""
    stored = read_if_stored(spark, folder, "order_fact")
    return store_fact(order_fact(spark, folder)) if stored is None else stored


def fact_from_tables(t: dict[str, DataFrame]) -> DataFrame:
    return facts.build_order_fact(
        cleaning.clean_orders(t["order_headers"]),
        t["order_items"],
        cleaning.clean_products(t["products"], t["category_translation"]),
        t["customers"],
        t["order_payments"],
        t["order_reviews"],
    )


def report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The report view of the fact, unfiltered."""
    return facts.report_view(order_fact(spark, folder))


def selection(spark: SparkSession, folder: str, years=facts.DEFAULT_YEARS, categories=()) -> DataFrame:
    return facts.fact_selection(report_rows(spark, folder), years, categories)


def _orders_clean(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_orders(load_raw_tables(spark, folder, ["order_headers"])["order_headers"])


# --- ingest, cleaning and the fact table --------------------------------------------------


def ingest_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Read the eight raw tables with declared types and store typed Parquet copies.

    Returns one row per table: rows stored and columns stored.
    """
    shapes = []
    for name, df in load_raw_tables(spark, folder, RAW_TABLES).items():
        stored = write_parquet(df, new_table_path(spark, name))
        shapes.append(profiling.table_shape(name, stored))
    return profiling.union_all(shapes)


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the cleaned orders table, logging its rows before and after whole-row
    repeats are removed."""
    orders = load_raw_tables(spark, folder, ["order_headers"])["order_headers"]
    stored = write_parquet(cleaning.clean_orders(orders), new_table_path(spark, "orders_clean"))
    before = cleaning.delivered_orders(orders).count()
    LOG.info("orders_clean: %d rows before removing repeats, %d after", before, stored.count())
    return stored


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the cleaned products table."""
    t = load_raw_tables(spark, folder, ["products", "category_translation"])
    cleaned = cleaning.clean_products(t["products"], t["category_translation"])
    return write_parquet(cleaned, new_table_path(spark, "products_clean"))


def build_order_fact(spark: SparkSession, folder: str, to: str | None = None) -> DataFrame:
    """Build the fact table from the raw tables, store it as Parquet partitioned by year, export it
    as headed CSV, and return the stored table with its columns in fact order.

    With ``to``, the fact is stored as ``order_fact.parquet`` in that folder, from which every
    report over the fact can then start.
    """
    fact = fact_from_tables(load_raw_tables(spark, folder, FACT_TABLES))
    stored = store_fact(fact, table_path(to, "order_fact") if to else None).select(*facts.FACT_COLUMNS)
    export_csv(stored, new_table_path(spark, "order_fact_csv"))
    return stored


def fact_from_csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the fact from ``<table>.csv`` exports, each a file or a folder of files.

    Fails on a missing column, on a record with the wrong number of fields, and on text where a
    number or timestamp is due.
    """
    return store_fact(fact_from_tables(load_csv_tables(spark, folder, FACT_TABLES))).select(*facts.FACT_COLUMNS)


def report_view(spark: SparkSession, folder: str) -> DataFrame:
    """The report view of the stored fact table, which is built first where the folder has none."""
    return facts.report_view(ensure_stored_fact(spark, folder))


def report_from_stored_fact(spark: SparkSession, folder: str, years=facts.DEFAULT_YEARS, categories=()) -> DataFrame:
    """Every figure of the interactive report, computed from the stored fact alone.

    Raw tables are read only where the folder has no ``order_fact.parquet`` yet.
    """
    return figures.report_figures(report_view(spark, folder), years, categories)


def read_report_view(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The report view of a stored fact table: Parquet (year partitions are pruned by later
    year filters) or the headed CSV export (read as text, then cast; bad numbers fail)."""
    if fmt == "parquet":
        return facts.report_view(spark.read.parquet(path))
    if fmt == "csv":
        from orderlens.sources.csv_io import read_csv

        return facts.report_view(read_csv(spark, path, multiline=True))
    raise ValueError("fmt must be parquet or csv")


def fact_selection(spark: SparkSession, folder: str, years=facts.DEFAULT_YEARS, categories=()) -> DataFrame:
    return selection(spark, folder, years, categories)


def filter_domains(spark: SparkSession, folder: str) -> DataFrame:
    return reports.filter_domains(report_rows(spark, folder))


# --- revenue reports ----------------------------------------------------------------------


def revenue_by_category(spark: SparkSession, folder: str, years=facts.DEFAULT_YEARS) -> DataFrame:
    return reports.revenue_by_category(selection(spark, folder, years))


def top_categories(spark: SparkSession, folder: str, n: int = 10, years=facts.DEFAULT_YEARS) -> DataFrame:
    return reports.top_categories(reports.revenue_by_category(selection(spark, folder, years)), n)


def monthly_revenue(spark: SparkSession, folder: str, years=facts.DEFAULT_YEARS, categories=()) -> DataFrame:
    return reports.monthly_revenue(selection(spark, folder, years, categories))


def monthly_revenue_stats(spark: SparkSession, folder: str, years=facts.DEFAULT_YEARS, categories=()) -> DataFrame:
    return reports.monthly_revenue_stats(monthly_revenue(spark, folder, years, categories))


def peak_month(spark: SparkSession, folder: str, years=facts.DEFAULT_YEARS, categories=()) -> DataFrame:
    return reports.peak_month(monthly_revenue(spark, folder, years, categories))


def category_monthly_revenue(spark: SparkSession, folder: str, years=facts.DEFAULT_YEARS) -> DataFrame:
    return reports.category_monthly_revenue(selection(spark, folder, years))


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    payments = load_raw_tables(spark, folder, ["order_payments"])["order_payments"]
    return reports.order_totals(payments).select(
        "order_id", F.col("order_total").cast("double"), F.col("payment_count").cast("bigint")
    )


def order_grain_revenue(spark: SparkSession, folder: str, years=facts.DEFAULT_YEARS) -> DataFrame:
    t = load_raw_tables(spark, folder, ["order_headers", "order_payments"])
    return reports.order_grain_revenue(
        cleaning.clean_orders(t["order_headers"]), reports.order_totals(t["order_payments"]), years
    )


def dashboard_kpis(spark: SparkSession, folder: str, years=facts.DEFAULT_YEARS, categories=()) -> DataFrame:
    return reports.dashboard_kpis(selection(spark, folder, years, categories))


def revenue_labels(spark: SparkSession, folder: str, n: int = 10, years=facts.DEFAULT_YEARS) -> DataFrame:
    sel = selection(spark, folder, years)
    top = reports.top_categories(reports.revenue_by_category(sel), n)
    return reports.revenue_labels(top, reports.monthly_revenue(sel))


def approx_distinct_customers(spark: SparkSession, folder: str, years=facts.DEFAULT_YEARS) -> DataFrame:
    return reports.approx_distinct_customers(selection(spark, folder, years))


def preview_rows(spark: SparkSession, folder: str, n: int = 10, years=facts.DEFAULT_YEARS, categories=()) -> DataFrame:
    return reports.preview_rows(selection(spark, folder, years, categories), n)


# --- exploration over fact rows -----------------------------------------------------------


def payment_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.payment_type_counts(order_fact(spark, folder))


def hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.hourly_activity(order_fact(spark, folder))


def review_score_counts(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.review_score_counts(order_fact(spark, folder))


def freight_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.freight_by_state(order_fact(spark, folder))


def freight_subsidy_categories(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.freight_subsidy_categories(order_fact(spark, folder))


def top_cities(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.top_cities(order_fact(spark, folder))


def delivery_performance_by_state(spark: SparkSession, folder: str) -> DataFrame:
    t = load_raw_tables(spark, folder, ["order_headers", "customers"])
    return exploration.delivery_performance_by_state(cleaning.clean_orders(t["order_headers"]), t["customers"])


def late_delivery_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.late_delivery_by_month(_orders_clean(spark, folder))


def mean_freight(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.mean_money(order_fact(spark, folder), "freight_value", "mean_freight")


def mean_approval_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.mean_approval_minutes(order_fact(spark, folder))


def mean_shipping_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.mean_of(order_fact(spark, folder), "shipping_ratio", "mean_shipping_ratio", below=100)


def median_payment(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.median_of(order_fact(spark, folder), "payment_value", "median_payment")


def approx_payment_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.approx_quantiles(
        order_fact(spark, folder), "payment_value", [0.25, 0.5, 0.75], ["q25", "q50", "q75"]
    )


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.correlation_matrix(order_fact(spark, folder), CORRELATION_COLUMNS)


def _hist(spark, folder, column, bins, below=None) -> DataFrame:
    return distributions.histogram(order_fact(spark, folder), column, bins, below)


def hist_delivery_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return _hist(spark, folder, "delivery_accuracy", 50)


def hist_freight(spark: SparkSession, folder: str) -> DataFrame:
    return _hist(spark, folder, "freight_value", 40, 100)


def hist_approval_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return _hist(spark, folder, "approval_duration_min", 40, 120)


def hist_price(spark: SparkSession, folder: str) -> DataFrame:
    return _hist(spark, folder, "price", 40, 500)


def hist_payment(spark: SparkSession, folder: str) -> DataFrame:
    return _hist(spark, folder, "payment_value", 50, 1000)


def hist_shipping_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return _hist(spark, folder, "shipping_ratio", 40, 100)


# --- profiling ------------------------------------------------------------------------------


def table_shapes(spark: SparkSession, folder: str) -> DataFrame:
    stored = load_as_stored(spark, folder)
    typed = load_raw_tables(spark, folder, FACT_TABLES)
    derived = {
        "orders_clean": cleaning.clean_orders(typed["order_headers"]),
        "products_clean": cleaning.clean_products(typed["products"], typed["category_translation"]),
        "order_fact": fact_from_tables(typed),
    }
    return profiling.table_shapes({**stored, **derived})


def schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.schema_profile(load_as_stored(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.null_profile(load_as_stored(spark, folder))


def null_profile_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.null_profile_by_status(load_as_stored(spark, folder, ["order_headers"])["order_headers"])


def rows_with_nulls(spark: SparkSession, folder: str) -> DataFrame:
    t = load_as_stored(spark, folder, ["order_headers", "order_reviews", "products"])
    return profiling.union_all([profiling.rows_with_nulls(n, df) for n, df in t.items()])


def duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.duplicate_count(load_as_stored(spark, folder))


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.status_counts(load_as_stored(spark, folder, ["order_headers"])["order_headers"])


def negative_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = load_as_stored(spark, folder, ["order_payments", "order_items"])
    return profiling.negative_counts(t["order_payments"], t["order_items"])


def review_score_range(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.review_score_range(load_as_stored(spark, folder, ["order_reviews"])["order_reviews"])


def dedup_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = load_raw_tables(spark, folder, ["order_headers", "order_items", "order_payments"])
    return profiling.dedup_counts(t["order_headers"], t["order_items"], t["order_payments"])


def data_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.data_quality_audit(load_as_stored(spark, folder))


# --- RFM segmentation -----------------------------------------------------------------------


def _order_grain_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = load_raw_tables(spark, folder, ["order_headers", "order_payments", "customers"])
    return rfm.order_grain_rfm_input(
        cleaning.clean_orders(t["order_headers"]), t["customers"], reports.order_totals(t["order_payments"])
    )


def rfm_table(spark: SparkSession, folder: str) -> DataFrame:
    """The per-person segment table at order grain over all delivered orders (not stored)."""
    return rfm.rfm_segments(_order_grain_rows(spark, folder))


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Score and segment every person at order grain; store and return the segment table."""
    return write_parquet(rfm_table(spark, folder), new_table_path(spark, "rfm_segments"))


def approx_rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``rfm_segments`` but with approximate recency and monetary quintile edges."""
    return rfm.rfm_segments(_order_grain_rows(spark, folder), approximate=True)


def dashboard_rfm(spark: SparkSession, folder: str, years=facts.DEFAULT_YEARS) -> DataFrame:
    """Segments as the report computes them: fact-grain payments within chosen years."""
    rows = rfm.fact_grain_rfm_input(selection(spark, folder, years))
    return rfm.rfm_segments(rows).drop("RFM_Score", "RFM_Total")


def rfm_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of the three measures; nobody is scored for it."""
    return rfm.rfm_describe(rfm.rfm_metrics(_order_grain_rows(spark, folder)))


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.segment_summary(rfm_table(spark, folder))


def segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.segment_counts(rfm_table(spark, folder))


def segment_avg_monetary(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.segment_avg_monetary(rfm_table(spark, folder))


def rfm_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_pivot(rfm_table(spark, folder))


def rfm_pivot_cell(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_pivot_cell(rfm_table(spark, folder))


def segment_summary_report(spark: SparkSession, folder: str, years=facts.DEFAULT_YEARS) -> DataFrame:
    return rfm.segment_summary_report(dashboard_rfm(spark, folder, years))


def champions_kpi(spark: SparkSession, folder: str, years=facts.DEFAULT_YEARS) -> DataFrame:
    return rfm.champions_kpi(dashboard_rfm(spark, folder, years))


def largest_segment(spark: SparkSession, folder: str, years=facts.DEFAULT_YEARS) -> DataFrame:
    return rfm.largest_segment(dashboard_rfm(spark, folder, years))


def top_customers_in_segment(
    spark: SparkSession, folder: str, segment: str = "Champions", years=facts.DEFAULT_YEARS
) -> DataFrame:
    return rfm.top_customers_in_segment(dashboard_rfm(spark, folder, years), segment)


def segment_movement(spark: SparkSession, folder: str, since: str = "2018-01-01") -> DataFrame:
    """People per pair of segments: as of the purchases before ``since``, and as of all."""
    rows = _order_grain_rows(spark, folder)
    earlier = rows.where(F.col("order_purchase_timestamp") < F.lit(since).cast("timestamp_ntz"))
    return rfm.segment_movement(rfm.rfm_segments(earlier), rfm.rfm_segments(rows))


# --- investigations --------------------------------------------------------------------------


def key_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.key_integrity_audit(load_as_stored(spark, folder))


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = load_raw_tables(spark, folder, ["order_headers", "order_items", "order_payments"])
    return integrity.payment_reconciliation(
        cleaning.clean_orders(t["order_headers"]), t["order_items"], t["order_payments"]
    )


def bundle_candidates(spark: SparkSession, folder: str) -> DataFrame:
    t = load_raw_tables(spark, folder, ["order_headers", "order_items"])
    return baskets.bundle_candidates(cleaning.clean_orders(t["order_headers"]), t["order_items"])


def one_star_causes(spark: SparkSession, folder: str) -> DataFrame:
    t = load_raw_tables(spark, folder, FACT_TABLES)
    return investigations.one_star_causes(
        cleaning.clean_orders(t["order_headers"]),
        t["order_items"],
        cleaning.clean_products(t["products"], t["category_translation"]),
        t["order_reviews"],
    )


def revenue_slowdown(spark: SparkSession, folder: str) -> DataFrame:
    t = load_raw_tables(spark, folder, ["order_headers", "order_payments", "order_reviews", "customers"])
    return investigations.revenue_slowdown(
        cleaning.clean_orders(t["order_headers"]),
        reports.order_totals(t["order_payments"]),
        t["order_reviews"],
        t["customers"],
    )


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    t = load_raw_tables(spark, folder, ["order_headers", "order_items", "order_reviews", "sellers"])
    return investigations.seller_scorecard(
        cleaning.clean_orders(t["order_headers"]), t["order_items"], t["order_reviews"], t["sellers"]
    )


def repeat_purchase_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    t = load_raw_tables(spark, folder, ["order_headers", "customers"])
    return investigations.repeat_purchase_cohorts(cleaning.clean_orders(t["order_headers"]), t["customers"])


def late_delivery_risk(spark: SparkSession, folder: str, since: str = "2018-07-01") -> DataFrame:
    """The risk of late delivery of each order placed from ``since`` on, by a model that has learnt
    from the deliveries before. The model is stored; ``delivery_risk.score`` applies it again."""
    t = load_raw_tables(spark, folder)
    model = delivery_risk.learn(t, since)
    newer = t["order_headers"].where(F.col("order_purchase_timestamp") >= F.lit(since).cast("timestamp_ntz"))
    return delivery_risk.score(spark, model, newer, t)


# --- decisions -------------------------------------------------------------------------------


def delivery_promises(spark: SparkSession, folder: str) -> DataFrame:
    t = load_raw_tables(spark, folder, ["order_headers", "order_items", "customers", "sellers"])
    return decisions.delivery_promises(
        cleaning.clean_orders(t["order_headers"]), t["order_items"], t["customers"], t["sellers"]
    )


def warehouse_sites(spark: SparkSession, folder: str) -> DataFrame:
    t = load_raw_tables(spark, folder, ["order_headers", "order_items", "customers", "sellers"])
    return decisions.warehouse_sites(
        cleaning.clean_orders(t["order_headers"]), t["order_items"], t["customers"], t["sellers"]
    )


def free_shipping_offer(spark: SparkSession, folder: str, min_spends=(120, 150)) -> DataFrame:
    t = load_raw_tables(spark, folder, ["order_headers", "order_items"])
    return decisions.free_shipping_offer(cleaning.clean_orders(t["order_headers"]), t["order_items"], min_spends)


def unrealised_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = load_raw_tables(spark, folder, ["order_headers", "order_payments"])
    return decisions.unrealised_revenue(t["order_headers"], reports.order_totals(t["order_payments"]))


def stock_forecast(spark: SparkSession, folder: str, month: str = "2018-07") -> DataFrame:
    t = load_raw_tables(spark, folder, ["order_headers", "order_items", "products", "category_translation"])
    products = cleaning.clean_products(t["products"], t["category_translation"])
    return decisions.stock_forecast(t["order_headers"], t["order_items"], products, month)


def reactivation_list(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the campaign list of people to win back."""
    t = load_raw_tables(spark, folder, FACT_TABLES)
    found = decisions.reactivation_list(
        rfm_table(spark, folder),
        cleaning.clean_orders(t["order_headers"]),
        t["order_items"],
        t["customers"],
        cleaning.clean_products(t["products"], t["category_translation"]),
    )
    return write_parquet(found, new_table_path(spark, "reactivation_list"))


# --- CSV exports ----------------------------------------------------------------------------


def csv_scan_report(spark: SparkSession, csv_folder: str, parquet_folder: str) -> DataFrame:
    """Read each raw table from its headed CSV export in ``csv_folder`` and compare it with
    the same table stored as Parquet in ``parquet_folder``.

    One row per table: records read and records matching no original row.
    """
    from orderlens.sources.csv_io import csv_mismatches, read_csv_table
    from orderlens.sources.tables import read_raw_table

    rows = []
    for name in RAW_TABLES:
        read_back = read_csv_table(spark, csv_folder, name)
        original = read_raw_table(spark, parquet_folder, name)
        rows.append(
            csv_mismatches(original, read_back).select(
                F.lit(name).alias("table_name"),
                F.col("row_count").cast("bigint"),
                F.col("mismatch_rows").cast("bigint"),
            )
        )
    return profiling.union_all(rows)


# --- the whole interactive report -----------------------------------------------------------


def dashboard_sections(
    view: DataFrame, years=facts.DEFAULT_YEARS, categories=(), n: int = 10, segment: str = "Champions"
) -> dict[str, DataFrame]:
    """Every table of the interactive report over a report view.

    Figures, revenue and exploration obey both filters; segments obey only the years and are
    recomputed within them.
    """
    sel = facts.fact_selection(view, years, categories)
    by_year = facts.fact_selection(view, years, ())
    top = reports.top_categories(reports.revenue_by_category(sel), n)
    monthly = reports.monthly_revenue(sel)
    segments = rfm.rfm_segments(rfm.fact_grain_rfm_input(by_year)).drop("RFM_Score", "RFM_Total")
    return {
        "kpis": reports.dashboard_kpis(sel),
        "top_categories": top,
        "monthly_revenue": monthly,
        "peak_month": reports.peak_month(monthly),
        "revenue_labels": reports.revenue_labels(top, monthly),
        "segment_summary": rfm.segment_summary_report(segments),
        "champions_kpi": rfm.champions_kpi(segments),
        "largest_segment": rfm.largest_segment(segments),
        "rfm_pivot": rfm.rfm_pivot(segments),
        "top_customers": rfm.top_customers_in_segment(segments, segment),
        "payment_type_counts": exploration.payment_type_counts(sel),
        "hourly_activity": exploration.hourly_activity(sel),
        "review_score_counts": exploration.review_score_counts(sel),
        "top_cities": exploration.top_cities(sel),
        "correlation_matrix": distributions.correlation_matrix(sel, CORRELATION_COLUMNS),
        "preview_rows": reports.preview_rows(sel, 10),
    }


def dashboard_refresh(spark: SparkSession, folder: str, years=facts.DEFAULT_YEARS, categories=()) -> DataFrame:
    """Recompute and store every report table from the stored fact, built first where there is none.

    Sections read the stored fact, not the raw tables: year partitions outside the selection
    are pruned at the scan and only the report columns each section needs are read, so no
    copy of the selection is held in memory. Segments are scored once and shared. Returns one
    row per section: its name, rows and stored location.
    """
    view = report_view(spark, folder)
    run = new_table_path(spark, "dashboard")
    summary = []
    for name, section in dashboard_sections(view, years, categories).items():
        path = f"{run}/{name}"
        rows = write_parquet(section, path).count()
        summary.append((name, rows, path))
    return spark.createDataFrame(summary, "section string, row_count bigint, path string")
