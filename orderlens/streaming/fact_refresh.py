"""Refreshing the stored fact table as new exports of the raw tables arrive.

Rows of the seven fact inputs arrive in batches, an order's header, items, payments and
reviews possibly in different batches and in any order, and dimension rows (products,
customers, category names) possibly after the sales that use them.

``refresh_fact`` takes in one batch: its raw rows are appended to stored raw tables (repeats
kept: the union of all batches is the table, repeats included).

``publish_fact`` merges what arrived since the last publication into a new stored table with
``year`` partitions, which holds the fact and nothing else:

1. the changed orders are found: orders named by new order rows, plus orders whose products,
   categories or customers are new;
2. their fact rows are rebuilt from the stored raw rows with the same ``build_order_fact`` as
   the batch job, once, however many batches changed them;
3. all other orders keep their rows of the last published table.

Changed orders are noted by groups, which a hash of the order id forms. The groups are few enough
to be sent to every task, so that neither the raw tables nor the published one have to be shuffled
to find the orders concerned. No file is ever rewritten. Batches go through a ``BatchLog``: they
may come in any order of their ids, and one that is processed twice, or restarted half way,
changes nothing.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.operators import cleaning, facts
from orderlens.sources.schemas import RAW_SCHEMAS
from orderlens.sources.store import write_parquet
from orderlens.sources.tables import conform
from orderlens.streaming.changelog import BatchLog

FACT_INPUTS = (
    "order_headers",
    "order_items",
    "order_payments",
    "order_reviews",
    "customers",
    "products",
    "category_translation",
)
ORDER_KEYED = ("order_headers", "order_items", "order_payments", "order_reviews")
# Groups of orders that are rebuilt together: a few megabytes when all have changed.
GROUPS = 2**18
PUBLICATIONS = "reached bigint, folder string"


def _declared(table: str) -> StructType:
    return StructType.fromDDL(", ".join(f"`{c}` {t}" for c, t in RAW_SCHEMAS[table]))


def _group():
    """The group of an order."""
    return F.pmod(F.xxhash64("order_id"), F.lit(GROUPS)).cast("int").alias("order_group")


def refresh_fact(spark: SparkSession, state: str, batch: dict[str, DataFrame], batch_id: int) -> None:
    """Take in one batch of raw rows (tables missing from ``batch`` bring no rows)."""
    log = BatchLog(spark, state)
    if log.is_committed(batch_id):
        return
    attempt = log.new_attempt()
    for t, rows in batch.items():
        rows = conform(rows, t).select(*_declared(t).fieldNames())
        log.append(f"raw_{t}", rows, batch_id, attempt, compression="zstd")
    log.commit(batch_id, attempt)


def _changed_groups(stored: dict[str, DataFrame], reached: int) -> DataFrame:
    """The groups of the orders that rows after the position ``reached`` concern."""
    new = {t: rows.where(F.col("position") > reached) for t, rows in stored.items()}
    old = {t: rows.where(F.col("position") <= reached) for t, rows in stored.items()}

    def using(t: str, column: str, ids: DataFrame) -> DataFrame:
        # Ids are compared by their hash, which is shorter; a chance match only rebuilds more orders.
        key = F.xxhash64(column).alias("key")
        return old[t].where(F.col(column).isNotNull()).select(key, _group()).join(ids.select(key), "key", "left_semi")

    categories = new["category_translation"].select("product_category_name")
    renamed = old["products"].join(categories, "product_category_name", "left_semi")
    products = new["products"].select("product_id").unionByName(renamed.select("product_id"))
    changed = [new[t].select(_group()) for t in ORDER_KEYED]
    changed.append(using("order_items", "product_id", products).select("order_group"))
    changed.append(using("order_headers", "customer_id", new["customers"]).select("order_group"))
    return reduce(DataFrame.unionByName, changed).distinct()


def _last_published(log: BatchLog) -> tuple[DataFrame | None, int]:
    """The last published table and the position it reaches; None and 0 before the first."""
    last = log.stored("publications", StructType.fromDDL(PUBLICATIONS)).orderBy(F.desc("reached"), "folder").first()
    if last is None:
        return None, 0
    return log.stored(last["folder"], StructType.fromDDL(facts.FACT_SCHEMA_DDL)), last["reached"]


def _fact_at(log: BatchLog, position: int) -> DataFrame:
    """The fact of all batches up to a position: the last published rows, but for changed orders."""
    base, reached = _last_published(log)
    stored = {t: log.read(f"raw_{t}", _declared(t), up_to=position) for t in FACT_INPUTS}
    concerned = {t: stored[t] for t in ORDER_KEYED}
    if base is not None:
        found = _changed_groups(stored, reached)
        groups = F.broadcast(write_parquet(found, f"{log.root}/changed/{uuid.uuid4().hex}"))
        for t in ORDER_KEYED:
            concerned[t] = stored[t].select("*", _group()).join(groups, "order_group", "left_semi")
        base = base.select("*", _group()).join(groups, "order_group", "left_anti").select(*facts.FACT_COLUMNS)
    rows = {t: df.select(*_declared(t).fieldNames()) for t, df in (stored | concerned).items()}
    rebuilt = facts.build_order_fact(
        cleaning.clean_orders(rows["order_headers"]),
        rows["order_items"],
        cleaning.clean_products(rows["products"], rows["category_translation"]),
        rows["customers"],
        rows["order_payments"],
        rows["order_reviews"],
    )
    return rebuilt if base is None else base.unionByName(rebuilt)


def current_fact(spark: SparkSession, state: str) -> DataFrame:
    """The refreshed fact table, with all batches taken in so far."""
    log = BatchLog(spark, state)
    return _fact_at(log, log.last_position())


def publish_fact(spark: SparkSession, state: str) -> DataFrame:
    """Store the refreshed fact as a new table by ``year``, and return that table.

    A batch that is committed meanwhile waits for the next publication.
    """
    log = BatchLog(spark, state)
    reached, folder = log.last_position(), f"published/{uuid.uuid4().hex}"
    fact = write_parquet(_fact_at(log, reached), f"{log.root}/{folder}", ["year"], compression="zstd")
    spark.createDataFrame([(reached, folder)], PUBLICATIONS).write.mode("append").parquet(f"{log.root}/publications")
    return fact.select(*facts.FACT_COLUMNS)
