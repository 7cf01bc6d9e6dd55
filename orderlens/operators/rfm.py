"""Recency, frequency and monetary (RFM) scores and customer segments.

Per person (``customer_unique_id``): Recency is the floored whole days from the person's
latest purchase to a reference date (the latest purchase of the input plus one day),
Frequency the distinct orders and Monetary the amount paid. Each measure becomes a score
1-5 by quintile bin, ``max(1, ceil(5 (r - 1) / (n - 1)))`` for ascending rank ``r`` among
``n`` people: equal recencies and amounts share a bin (and a bin may stay empty), while
frequencies are ranked by (Frequency, customer_unique_id), so equal frequencies are split by
id. Recency scores are reversed (most recent is 5).

Scale: the bins only need the keys at four sorted positions per measure, found by exact
distributed selection (``orderlens.operators.quantiles``); no window over the whole person
table runs, and the person table is stored once as Parquet in the shared folder because the
selection reads it several times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import (
    SEGMENT_ORDER,
    currency_text,
    elapsed_days,
    round_half_even,
    segment_label,
)
from orderlens.operators.quantiles import (
    exact_quantiles_many,
    quintile_bin,
    quintile_edges,
    quintile_edges_many,
)
from orderlens.sources.store import new_table_path, write_parquet

MONEY = "decimal(18,2)"
PERSON = "customer_unique_id"
RFM_COLUMNS = [
    PERSON,
    "Recency",
    "Frequency",
    "Monetary",
    "R_Score",
    "F_Score",
    "M_Score",
    "RFM_Score",
    "RFM_Total",
    "Segment",
]


def order_grain_rfm_input(orders_clean: DataFrame, customers: DataFrame, totals: DataFrame) -> DataFrame:
    """Cleaned orders resolved to people and joined to their order totals (both inner joins).

    One row per cleaned order row with a known customer and at least one payment.
    """
    return (
        orders_clean.select("order_id", "customer_id", "order_purchase_timestamp")
        .join(customers.select("customer_id", PERSON), "customer_id", "inner")
        .join(totals.select("order_id", F.col("order_total").alias("amount")), "order_id", "inner")
        .select(PERSON, "order_id", "order_purchase_timestamp", "amount")
    )


def fact_grain_rfm_input(selection: DataFrame) -> DataFrame:
    """Report rows resolved to people: each row's payment counts, repeats included."""
    return selection.where(F.col(PERSON).isNotNull()).select(
        PERSON,
        "order_id",
        "order_purchase_timestamp",
        F.col("payment_value").cast(MONEY).alias("amount"),
    )


def rfm_metrics(rows: DataFrame) -> DataFrame:
    """Recency, Frequency and Monetary per person from (person, order, purchase time, amount).

    The people are stored once in the shared folder; the latest purchase of them all, and every
    pass over the result, reads that table instead of running the input's joins again. Monetary
    stays ``decimal`` so that equal amounts tie exactly; nulls add 0.
    """
    per_person = rows.groupBy(PERSON).agg(
        F.max("order_purchase_timestamp").alias("last_ts"),
        F.count_distinct("order_id").cast("bigint").alias("Frequency"),
        F.coalesce(F.sum("amount"), F.lit(0).cast(MONEY)).alias("Monetary"),
    )
    people = write_parquet(per_person, new_table_path(rows.sparkSession, "rfm_people"))
    latest = people.agg(F.max("last_ts").cast("string")).first()[0]
    reference = F.lit(latest).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")
    return people.select(PERSON, elapsed_days("last_ts", reference).alias("Recency"), "Frequency", "Monetary")


def score_rfm(metrics: DataFrame, *, approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Add the three scores, the score code and total, and the segment.

    ``metrics`` is read several times, so it should come from a stored table, as ``rfm_metrics``
    returns it.

    ``approximate`` takes the recency and monetary edges from ``percentile_approx`` in one
    pass instead of exact selection; frequency edges stay exact.
    """
    people = metrics
    n = people.count()
    if n == 0:
        return _with_scores(people, F.lit(1), F.lit(1), F.lit(1))
    if approximate:
        f_edges = quintile_edges(people, ["Frequency", PERSON], n)
        r_edges, m_edges = _approx_edges(people, n, accuracy)
    else:
        edges = quintile_edges_many(
            people, {"r": ["Recency"], "f": ["Frequency", PERSON], "m": ["Monetary"]}, n
        )
        r_edges, f_edges, m_edges = edges["r"], edges["f"], edges["m"]
    r_score = F.lit(6) - quintile_bin(["Recency"], r_edges)
    f_score = quintile_bin(["Frequency", PERSON], f_edges)
    m_score = quintile_bin(["Monetary"], m_edges)
    return _with_scores(people, r_score, f_score, m_score)


def _approx_edges(people: DataFrame, n: int, accuracy: int):
    probs = [(k * (n - 1) // 5) / max(n - 1, 1) for k in range(1, 5)]
    row = people.agg(
        F.percentile_approx("Recency", probs, accuracy).alias("r"),
        F.percentile_approx(F.col("Monetary").cast("double"), probs, accuracy).alias("m"),
    ).first()
    return [(v,) for v in row["r"]], [(v,) for v in row["m"]]


def _with_scores(people: DataFrame, r_score, f_score, m_score) -> DataFrame:
    scored = people.select(
        PERSON,
        "Recency",
        "Frequency",
        "Monetary",
        r_score.cast("int").alias("R_Score"),
        f_score.cast("int").alias("F_Score"),
        m_score.cast("int").alias("M_Score"),
    )
    return scored.select(
        PERSON,
        "Recency",
        "Frequency",
        F.col("Monetary").cast("double").alias("Monetary"),
        "R_Score",
        "F_Score",
        "M_Score",
        F.concat(
            F.col("R_Score").cast("string"), F.col("F_Score").cast("string"), F.col("M_Score").cast("string")
        ).alias("RFM_Score"),
        (F.col("R_Score") + F.col("F_Score") + F.col("M_Score")).cast("int").alias("RFM_Total"),
        segment_label().alias("Segment"),
    )


def rfm_segments(rows: DataFrame, *, approximate: bool = False) -> DataFrame:
    """Metrics, scores and segment per person from (person, order, purchase time, amount)."""
    return score_rfm(rfm_metrics(rows), approximate=approximate)


# --- summaries over a segment table ---------------------------------------------------------


def segment_frame(spark: SparkSession) -> DataFrame:
    """The six segments with their display order, 1 to 6."""
    return spark.createDataFrame(
        [(i + 1, s) for i, s in enumerate(SEGMENT_ORDER)], "display_order int, Segment string"
    )


def _segment_aggregates(rfm: DataFrame) -> DataFrame:
    return rfm.groupBy("Segment").agg(
        F.count("*").alias("customers"),
        (F.sum("Recency").cast("double") / F.count("*")).alias("mean_recency"),
        (F.sum("Frequency").cast("double") / F.count("*")).alias("mean_frequency"),
        (F.sum(F.col("Monetary").cast(MONEY)).cast("double") / F.count("*")).alias("mean_monetary"),
    )


def _with_share(per_segment: DataFrame) -> DataFrame:
    # At most six rows, so the total over all of them is a bounded window.
    total = F.sum("customers").over(Window.partitionBy())
    return per_segment.withColumn("share", F.col("customers").cast("double") / total * F.lit(100.0))


def segment_summary(rfm: DataFrame) -> DataFrame:
    """Per segment present: people, rounded mean measures and share, largest first."""
    s = _with_share(_segment_aggregates(rfm))
    order = [F.col("customers").desc(), F.col("Segment").asc()]
    return s.select(
        "Segment",
        F.col("customers").cast("bigint"),
        round_half_even("mean_recency", 1).alias("avg_recency"),
        round_half_even("mean_frequency", 1).alias("avg_frequency"),
        round_half_even("mean_monetary", 1).alias("avg_monetary"),
        round_half_even("share", 1).alias("pct"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
    )


def segment_summary_report(rfm: DataFrame) -> DataFrame:
    """All six segments in display order; empty segments carry nulls."""
    summary = segment_summary(rfm).drop("position")
    return (
        segment_frame(rfm.sparkSession)
        .join(F.broadcast(summary), "Segment", "left")
        .select(
            "display_order",
            "Segment",
            "customers",
            "avg_recency",
            "avg_frequency",
            "avg_monetary",
            "pct",
            currency_text("avg_monetary", 0).alias("monetary_text"),
        )
    )


def segment_counts(rfm: DataFrame) -> DataFrame:
    """People per segment, all six in display order, 0 for empty segments."""
    counts = rfm.groupBy("Segment").agg(F.count("*").alias("customers"))
    return segment_frame(rfm.sparkSession).join(F.broadcast(counts), "Segment", "left").select(
        "display_order", "Segment", F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers")
    )


def segment_avg_monetary(rfm: DataFrame) -> DataFrame:
    """Unrounded mean Monetary per segment, all six in display order, 0 for empty ones."""
    means = _segment_aggregates(rfm).select("Segment", "mean_monetary")
    return segment_frame(rfm.sparkSession).join(F.broadcast(means), "Segment", "left").select(
        "display_order",
        "Segment",
        F.coalesce("mean_monetary", F.lit(0.0)).alias("avg_monetary"),
    )


def champions_kpi(rfm: DataFrame) -> DataFrame:
    """Size, share and mean spend of the Champions; no row when there are no people."""
    is_champion = F.col("Segment") == F.lit("Champions")
    totals = rfm.agg(
        F.count("*").alias("people"),
        F.count_if(is_champion).alias("champions"),
        F.sum(F.when(is_champion, F.col("Monetary").cast(MONEY))).alias("champion_spend"),
    )
    return totals.where(F.col("people") > 0).select(
        F.col("champions").cast("bigint"),
        (F.col("champions").cast("double") / F.col("people") * F.lit(100.0)).alias("champions_pct"),
        F.coalesce(F.col("champion_spend").cast("double") / F.col("champions"), F.lit(0.0)).alias(
            "champions_avg_monetary"
        ),
    )


def largest_segment(rfm: DataFrame) -> DataFrame:
    """The biggest segment (earliest in display order on ties) and its share of people."""
    counts = segment_counts(rfm)
    people = counts.agg(F.sum("customers").alias("people"))
    top = counts.orderBy(F.col("customers").desc(), F.col("display_order").asc()).limit(1)
    return top.crossJoin(people).where(F.col("people") > 0).select(
        "Segment",
        "customers",
        (F.col("customers").cast("double") / F.col("people") * F.lit(100.0)).alias("pct"),
    )


def rfm_pivot(rfm: DataFrame) -> DataFrame:
    """Mean Monetary for each (R_Score, F_Score) pair as five rows and columns f1..f5."""
    spark = rfm.sparkSession
    grid = (
        rfm.groupBy("R_Score")
        .pivot("F_Score", [1, 2, 3, 4, 5])
        .agg(F.sum(F.col("Monetary").cast(MONEY)).cast("double") / F.count(F.col("Monetary")))
    )
    for k in range(1, 6):
        grid = grid.withColumnRenamed(str(k), f"f{k}")
    rows = spark.range(1, 6).select(F.col("id").cast("int").alias("R_Score"))
    return rows.join(F.broadcast(grid), "R_Score", "left").select(
        "R_Score", *[F.col(f"f{k}").cast("double").alias(f"f{k}") for k in range(1, 6)]
    )


def rfm_pivot_cell(rfm: DataFrame, r: int = 5, f: int = 5) -> DataFrame:
    """Mean Monetary of the people with R_Score ``r`` and F_Score ``f``; null when none."""
    cell = (F.col("R_Score") == r) & (F.col("F_Score") == f)
    return rfm.agg(
        (F.sum(F.when(cell, F.col("Monetary").cast(MONEY))).cast("double") / F.count_if(cell)).alias(
            "avg_monetary"
        )
    )


def top_customers_in_segment(rfm: DataFrame, segment: str = "Champions", n: int = 50) -> DataFrame:
    """The ``n`` highest spenders of ``segment``, ties by id, numbered, with a currency label."""
    if segment not in SEGMENT_ORDER:
        raise ValueError(f"unknown segment {segment!r}")
    order = [F.col("Monetary").desc(), F.col(PERSON).asc()]
    top = rfm.where(F.col("Segment") == segment).orderBy(*order).limit(int(n))
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        PERSON,
        "Recency",
        "Frequency",
        "Monetary",
        currency_text("Monetary", 2).alias("monetary_text"),
    )


def segment_movement(before: DataFrame, after: DataFrame) -> DataFrame:
    """People per pair of segments in two segment tables; people only in ``after`` were in none
    before."""
    earlier = before.select(PERSON, F.col("Segment").alias("segment_before"))
    return (
        after.select(PERSON, F.col("Segment").alias("segment_after"))
        .join(earlier, PERSON, "left")
        .groupBy("segment_before", "segment_after")
        .agg(F.count("*").alias("people"))
    )


RFM_STATISTICS = ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]


def rfm_describe(rfm: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each measure, 2 decimals.

    Quartiles are exact and linearly interpolated (order statistics, not a sort of the whole
    table). 24 rows; none when there are no people.
    """
    spark = rfm.sparkSession
    measures = ("Recency", "Frequency", "Monetary")
    aggs = [F.count("*").alias("n")]
    for m in measures:
        total = F.sum(F.col(m).cast(MONEY)) if m == "Monetary" else F.sum(m)
        aggs += [
            (total.cast("double") / F.count(m)).alias(f"{m}_mean"),
            F.stddev_samp(F.col(m).cast("double")).alias(f"{m}_std"),
            F.min(m).cast("double").alias(f"{m}_min"),
            F.max(m).cast("double").alias(f"{m}_max"),
        ]
    basic = rfm.agg(*aggs).first()
    n = basic["n"]
    if n == 0:
        return spark.createDataFrame([], "measure string, statistic string, value double")
    quartiles = exact_quantiles_many(rfm, {m: [0.25, 0.5, 0.75] for m in measures}, n=n)
    rows = []
    for m in measures:
        q25, q50, q75 = quartiles[m]
        values = {
            "count": float(n),
            "mean": basic[f"{m}_mean"],
            "std": basic[f"{m}_std"] if n > 1 else None,
            "min": basic[f"{m}_min"],
            "25%": q25,
            "50%": q50,
            "75%": q75,
            "max": basic[f"{m}_max"],
        }
        rows += [(m, s, values[s]) for s in RFM_STATISTICS]
    raw = spark.createDataFrame(rows, "measure string, statistic string, value double")
    return raw.select("measure", "statistic", round_half_even("value", 2).alias("value"))
