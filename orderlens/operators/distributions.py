"""Histograms, means, medians, quantiles and correlations over fact rows.

Histograms use equal-width bins from the minimum to the maximum of the kept values (not from
zero to the cap): bins are closed on the left, the last one also on the right, empty bins are
reported, and a constant input widens the range by 0.5 each way. The bin of a value is found
with doubles exactly as the edges ``lo + i * w`` are computed, so a value on an edge always
lands in the bin that edge opens.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.quantiles import exact_quantiles


def histogram(df: DataFrame, column: str, bins: int, below: float | None = None) -> DataFrame:
    """Equal-width histogram of the non-null ``column`` values (strictly below ``below``).

    Returns ``bin, lower, upper, row_count`` for every bin 0..bins-1, or no rows when there
    are no values. The range is one aggregate row, attached by a broadcast cross join.
    """
    x = F.col(column).cast("double")
    values = df.select(x.alias("x")).where(F.col("x").isNotNull())
    if below is not None:
        values = values.where(F.col("x") < F.lit(float(below)))
    stats = values.agg(F.min("x").alias("mn"), F.max("x").alias("mx")).where(F.col("mn").isNotNull())
    rng = stats.select(
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    ).select("lo", "hi", ((F.col("hi") - F.col("lo")) / F.lit(float(bins))).alias("w"))
    rng = F.broadcast(rng)

    last = bins - 1

    def edge(i):
        return F.col("lo") + i * F.col("w")

    guess = F.least(
        F.floor((F.col("x") - F.col("lo")) / (F.col("hi") - F.col("lo")) * F.lit(float(bins))).cast("int"),
        F.lit(last),
    )
    binned = values.crossJoin(rng).select("x", "lo", "w", guess.alias("g"))
    stepped_down = F.when(F.col("x") < edge(F.col("g")), F.col("g") - 1).otherwise(F.col("g"))
    binned = binned.select("x", "lo", "w", stepped_down.alias("g"))
    stepped_up = F.when((F.col("g") < last) & (F.col("x") >= edge(F.col("g") + 1)), F.col("g") + 1).otherwise(
        F.col("g")
    )
    counts = binned.select(stepped_up.alias("bin")).groupBy("bin").agg(F.count("*").alias("row_count"))

    spark = df.sparkSession
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(rng)
    return (
        all_bins.join(counts, "bin", "left")
        .select(
            "bin",
            (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
            F.when(F.col("bin") == last, F.col("hi"))
            .otherwise(F.col("lo") + (F.col("bin") + 1) * F.col("w"))
            .alias("upper"),
            F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        )
    )


def mean_of(df: DataFrame, column: str, name: str, below: float | None = None) -> DataFrame:
    """One row: the mean of the non-null values of ``column`` (strictly below ``below``)."""
    x = F.col(column).cast("double")
    kept = x if below is None else F.when(x < F.lit(float(below)), x)
    return df.agg(F.avg(kept).alias(name))


def mean_money(df: DataFrame, column: str, name: str) -> DataFrame:
    """One row: the mean of a money column, summed exactly as decimal; null when empty."""
    return df.agg(
        (F.sum(F.col(column).cast("decimal(18,2)")).cast("double") / F.count(column)).alias(name)
    )


def mean_approval_minutes(fact: DataFrame, below: float = 120.0) -> DataFrame:
    """One row: mean minutes from purchase to approval over rows approved within ``below``.

    The whole microseconds are summed as integers and divided once, so the mean is the same
    however the rows are partitioned.
    """
    kept = F.col("approval_duration_min") < F.lit(float(below))
    micros = F.timestamp_diff("MICROSECOND", F.col("order_purchase_timestamp"), F.col("order_approved_at"))
    return fact.agg(
        (F.sum(F.when(kept, micros)).cast("double") / F.count_if(kept) / F.lit(60_000_000.0)).alias(
            "mean_approval_minutes"
        )
    )


def median_of(df: DataFrame, column: str, name: str) -> DataFrame:
    """One row: the exact median of the non-null values, by distributed selection."""
    spark = df.sparkSession
    q = exact_quantiles(df, column, [0.5], materialize=True, middle_mean=True)
    return spark.createDataFrame([(q[0] if q else None,)], f"{name} double")


def approx_quantiles(df: DataFrame, column: str, probs: list[float], names: list[str], accuracy: int = 10_000):
    """One row of approximate quantiles (``percentile_approx``); each is one of the values and
    its rank is within ``1 / accuracy`` of the target. No row when there are no values."""
    x = F.col(column).cast("double")
    row = df.where(x.isNotNull()).agg(
        F.count("*").alias("n"), F.percentile_approx(x, probs, accuracy).alias("q")
    )
    return row.where(F.col("n") > 0).select(*[F.col("q")[i].alias(nm) for i, nm in enumerate(names)])


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``columns``, dropping nulls pair by pair.

    One aggregate pass computes, for each unordered pair, the co-moment sums over rows where
    both are non-null. r is null with fewer than two such rows or a constant column.
    """
    cols = {c: F.col(c).cast("double") for c in columns}
    aggs = []
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    for i, (a, b) in enumerate(pairs):
        both = cols[a].isNotNull() & cols[b].isNotNull()
        xa, xb = F.when(both, cols[a]), F.when(both, cols[b])
        aggs += [
            F.regr_count(xb, xa).alias(f"n{i}"),
            F.regr_sxy(xb, xa).alias(f"sxy{i}"),
            F.regr_sxx(xb, xa).alias(f"sxx{i}"),
            F.regr_syy(xb, xa).alias(f"syy{i}"),
        ]
    stats = df.agg(*aggs)
    rows = []
    for i, (a, b) in enumerate(pairs):
        denom = F.sqrt(F.col(f"sxx{i}") * F.col(f"syy{i}"))
        r = F.when(
            (F.col(f"n{i}") >= 2) & (F.col(f"sxx{i}") > 0) & (F.col(f"syy{i}") > 0),
            F.try_divide(F.col(f"sxy{i}"), denom),
        )
        if a == b:
            r = F.when(r.isNotNull(), F.lit(1.0))
        rows.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), r.alias("r")))
        if a != b:
            rows.append(F.struct(F.lit(b).alias("column_a"), F.lit(a).alias("column_b"), r.alias("r")))
    return stats.select(F.explode(F.array(*rows)).alias("p")).select("p.column_a", "p.column_b", "p.r")
