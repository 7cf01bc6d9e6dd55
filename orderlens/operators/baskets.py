"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.store import new_table_path, write_parquet

# An order's products are paired block by block, so that a task holds no more than this many of
# a very large order at once.
PRODUCTS_PER_BLOCK = 1000


def product_pairs(baskets: DataFrame, per_block: int = PRODUCTS_PER_BLOCK) -> DataFrame:
    """``product_a < product_b`` for each two products of an order, once an order.

    ``baskets`` has distinct (order_id, product_id). An order of k products gives k(k-1)/2 rows;
    its products are dealt to blocks by a hash, and each pair of blocks is joined apart.
    """
    sizes = baskets.groupBy("order_id").agg(F.count("*").alias("products")).where(F.col("products") > 1)
    blocks = F.ceil(F.col("products") / per_block)
    dealt = baskets.join(sizes, "order_id").select(
        "order_id",
        "product_id",
        F.pmod(F.xxhash64("product_id"), blocks).alias("block"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("other"),
    )
    first = dealt.select("order_id", F.col("product_id").alias("product_a"), F.col("block").alias("i"), F.col("other").alias("j"))
    second = dealt.select("order_id", F.col("product_id").alias("product_b"), F.col("other").alias("i"), F.col("block").alias("j"))
    pairs = first.join(second, ["order_id", "i", "j"]).where(F.col("product_a") < F.col("product_b"))
    return pairs.select("product_a", "product_b")


def bundle_candidates(orders_clean: DataFrame, order_items: DataFrame) -> DataFrame:
    """Each two products that share a delivered order, with how often and how surprisingly.

    ``lift`` compares the orders that hold both with those expected if the products were bought
    independently: above 1 they attract each other. Units, repeats and sellers don't matter.
    """
    spark = order_items.sparkSession
    delivered = order_items.join(orders_clean.select("order_id"), "order_id", "left_semi")
    baskets = write_parquet(
        delivered.select("order_id", "product_id").where(F.col("product_id").isNotNull()).distinct(),
        new_table_path(spark, "baskets"),
    )
    orders = baskets.agg(F.count_distinct("order_id").alias("orders"))
    sold = baskets.groupBy("product_id").agg(F.count("*").alias("n"))
    together = product_pairs(baskets).groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    return (
        together.join(sold.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
        .join(sold.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
        .crossJoin(F.broadcast(orders))  # one row
        .select(
            "product_a",
            "product_b",
            "orders_together",
            "orders_a",
            "orders_b",
            (
                F.col("orders_together").cast("double")
                * F.col("orders")
                / (F.col("orders_a").cast("double") * F.col("orders_b"))
            ).alias("lift"),
        )
    )
