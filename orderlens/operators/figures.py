"""Every figure of the interactive report in one narrow table, from the report view alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators import distributions, exploration, facts, reports, rfm

CORRELATION_COLUMNS = ["price", "freight_value", "product_weight_g", "review_score"]
KPIS = ["total_revenue", "total_orders", "avg_order_value", "total_customers"]


def grouped_figures(selection: DataFrame) -> DataFrame:
    """Revenue per category and month, rows per payment type and hour; null keys get no row.

    Each row is counted under all its keys in a single pass, summed before the shuffle.
    """
    keys = {
        "category": "product_category_name_english",
        "month": "month_year",
        "payment_type": "payment_type",
        "hour": "purchase_hour",
    }
    found = F.array(*[F.struct(F.lit(s).alias("section"), F.col(c).cast("string").alias("item")) for s, c in keys.items()])
    return (
        selection.select("payment_value", F.explode(found).alias("key"))
        .where(F.col("key.item").isNotNull())
        .groupBy("key.section", "key.item")
        .agg(reports.money_sum("payment_value").alias("revenue"), F.count("*").cast("double").alias("rows"))
        .select(
            "section",
            "item",
            F.when(F.col("section").isin("category", "month"), F.col("revenue")).otherwise(F.col("rows")).alias("value"),
        )
    )


def report_figures(view: DataFrame, years=facts.DEFAULT_YEARS, categories=()) -> DataFrame:
    """``section, item, value`` for each figure of a selection of report rows.

    Sections: ``kpi``, ``category``, ``month``, ``payment_type``, ``hour``, ``city`` (the ten
    with most rows), ``correlation`` and ``segment``. Segments obey the years only and are all
    listed; an empty selection has no other rows.
    """
    selected = facts.fact_selection(view, years, categories)
    kpis = reports.dashboard_kpis(selected).select(
        F.explode(F.array(*[F.struct(F.lit(k).alias("item"), F.col(k).cast("double").alias("value")) for k in KPIS])).alias("k")
    )
    cities = exploration.top_cities(selected)
    correlation = distributions.correlation_matrix(selected, CORRELATION_COLUMNS)
    any_row = F.broadcast(selected.select(F.lit(True).alias("any")).limit(1))
    people = rfm.rfm_segments(rfm.fact_grain_rfm_input(facts.fact_selection(view, years, ())))

    def section(df: DataFrame, name: str, item, value: str) -> DataFrame:
        return df.select(F.lit(name).alias("section"), item.alias("item"), F.col(value).cast("double").alias("value"))

    return (
        section(kpis, "kpi", F.col("k.item"), "k.value")
        .unionByName(grouped_figures(selected))
        .unionByName(section(cities, "city", F.col("customer_city"), "row_count"))
        .unionByName(section(correlation.crossJoin(any_row), "correlation", F.concat_ws(",", "column_a", "column_b"), "r"))
        .unionByName(section(rfm.segment_counts(people), "segment", F.col("Segment"), "customers"))
    )
