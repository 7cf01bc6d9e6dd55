"""A uniform random shuffle into shards of exact sizes.

The numbers of rows that go from each input partition to each shard are drawn first, from the
distribution they have under a uniform shuffle (multivariate hypergeometric). Each partition
then permutes its rows and deals them out by those numbers, the rows are exchanged, and each
shard permutes what it got.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlens.sources.store import new_table_path, write_parquet

# Rows that one task puts in order; larger shards are dealt to several tasks.
ROWS_PER_BLOCK = 100_000


def hypergeometric(rng: np.random.Generator, good: int, rest: int, drawn: int) -> int:
    """How many of ``drawn`` out of ``good + rest`` rows are good; for populations of any size.

    Sums the distribution outwards from its mode, over all values or 12 standard deviations.
    """
    total = good + rest
    if not total or not drawn:
        return 0
    low, high = max(0, drawn - rest), min(good, drawn)
    mode = min(high, max(low, (drawn + 1) * (good + 1) // (total + 2)))
    reach = 30 + int(12 * (drawn * (good / total) * (rest / total)) ** 0.5)
    k = np.arange(max(low, mode - reach), min(high, mode + reach) + 1, dtype="f8")
    # log of p(k + 1) / p(k)
    step = np.log(good - k[:-1]) + np.log(drawn - k[:-1]) - np.log(k[1:]) - np.log(rest - drawn + k[1:])
    logs = np.concatenate([[0.0], np.cumsum(step)])
    p = np.cumsum(np.exp(logs - logs.max()))
    return int(k[np.searchsorted(p, rng.random() * p[-1], side="right")])


def communication_matrix(rows: list[int], shards: list[int], seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard; sums are exactly ``rows`` and ``shards``."""
    rng = np.random.default_rng(seed)
    room = [int(n) for n in shards]
    matrix = np.zeros((len(rows), len(shards)), "i8")
    for i, n in enumerate(rows):
        rest = sum(room)
        for j, free in enumerate(room):
            rest -= free
            matrix[i, j] = sent = hypergeometric(rng, free, rest, n)
            room[j] -= sent
            n -= sent
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Put every row of ``df`` into a random ``shard``, at a random ``slot`` (gapless from 0).

    Shard sizes differ by at most one row. All orders are equally likely, whatever the order,
    repeats or nulls of the input. Columns already called ``shard`` or ``slot`` are replaced; all
    others stay, whatever their names.
    An empty table stays empty. The driver holds one number for each partition and shard.
    """
    spark = df.sparkSession
    # The caller's columns travel inside one, so that no name can clash.
    drawn = df.select(
        F.struct(*[df[f"`{c}`"] for c in df.columns if c not in ("shard", "slot")]).alias("row"),
        F.spark_partition_id().alias("_from"),
        F.rand(seed).alias("_order"),
        F.rand(seed + 1).alias("_place"),
    )
    rows = write_parquet(drawn, new_table_path(spark, "sharding"))
    counts = sorted((r["_from"], r["count"]) for r in rows.groupBy("_from").count().toLocalIterator())
    total = sum(n for _, n in counts)
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = communication_matrix([n for _, n in counts], sizes, seed)
    # Of a partition's permuted rows, shard s takes those up to ends[s].
    ends = spark.createDataFrame(
        [(p, e) for (p, _), e in zip(counts, np.cumsum(matrix, axis=1).tolist())], "_from int, _ends array<bigint>"
    )
    place = F.row_number().over(Window.partitionBy("_from").orderBy("_order"))
    blocks = -(-total // shards // ROWS_PER_BLOCK) or 1
    dealt = (
        rows.withColumn("_n", place)
        .join(ends, "_from")
        .withColumn("shard", F.size(F.filter("_ends", lambda e: e < F.col("_n"))))
        .withColumn("_block", F.floor(F.col("_place") * blocks).cast("int"))
        .drop("_from", "_order", "_n", "_ends")
    )
    dealt = write_parquet(dealt, new_table_path(spark, "sharding"))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "_block").count().select(
        "shard", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")
    )
    within = Window.partitionBy("shard", "_block").orderBy("_place")
    return (
        dealt.withColumn("_n", F.row_number().over(within))
        .join(starts, ["shard", "_block"])
        .select("row.*", "shard", (F.col("_start") + F.col("_n") - 1).alias("slot"))
    )
