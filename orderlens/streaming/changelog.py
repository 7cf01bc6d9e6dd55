"""An append-only table log keyed by micro-batch, safe to replay.

``foreachBatch`` runs a micro-batch at least once: after a failure or a restart the same batch
id comes again with the same input. Each run of a batch writes its rows under a fresh attempt
id and, once every table is written, records ``(batch_id, attempt)`` in a commit table.
Readers keep, for each batch, only the first committed attempt, so a half-written or repeated
attempt changes nothing and no file ever has to be removed.

Batches count in the order in which they are committed, whatever their ids, and one runs at a
time. Rows with an ``order_id`` can be kept in folders by a hash of it, so that a later batch
reads only the folders of the orders it mentions.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

# Folders that orders are spread over; a log keeps this number for life.
PARTS = 16
COMMITS = "batch_id bigint, attempt string, position bigint"


def part_of_order():
    """The folder of an order: 0 to ``PARTS`` - 1."""
    return F.pmod(F.xxhash64("order_id"), F.lit(PARTS)).cast("int")


def parts_of(orders: DataFrame) -> list[int]:
    """The folders that hold the given orders, at most ``PARTS``."""
    return [r["part"] for r in orders.select(part_of_order().alias("part")).distinct().collect()]


class BatchLog:
    """Tables of rows appended per batch under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def new_attempt(self) -> str:
        return uuid.uuid4().hex

    def append(
        self,
        table: str,
        df: DataFrame,
        batch_id: int,
        attempt: str,
        partition_by: list[str] | None = None,
        by_order: bool = False,
        compression: str | None = None,
    ):
        """Append ``df`` as part of ``attempt`` of ``batch_id`` (visible once committed).

        ``by_order`` keeps the rows in folders by their order; a table is always written alike.
        ``compression`` is a Parquet codec; by default the session's.
        """
        out = df.withColumns({"batch_id": F.lit(int(batch_id)).cast("bigint"), "attempt": F.lit(attempt)})
        folders = list(partition_by or [])
        if by_order:
            # One file a folder, but for folders that are large enough to be split.
            out = out.withColumn("part", part_of_order()).hint("rebalance", F.col("part"))
            folders.insert(0, "part")
        writer = out.write.mode("append")
        if compression:
            writer = writer.option("compression", compression)
        if folders:
            writer = writer.partitionBy(*folders)
        writer.parquet(f"{self.root}/{table}")

    def commit(self, batch_id: int, attempt: str) -> None:
        row = (int(batch_id), attempt, self.last_position() + 1)
        self.spark.createDataFrame([row], COMMITS).coalesce(1).write.mode("append").parquet(f"{self.root}/commits")

    def committed(self) -> DataFrame:
        """The chosen attempt of each committed batch (the smallest attempt id), and its position."""
        first = F.min(F.struct("attempt", "position")).alias("first")
        return self.stored("commits", StructType.fromDDL(COMMITS)).groupBy("batch_id").agg(first).select("batch_id", "first.*")

    def last_position(self) -> int:
        """The position of the latest commit; 0 before the first."""
        return self.committed().agg(F.max("position")).first()[0] or 0

    def is_committed(self, batch_id: int) -> bool:
        return self.committed().where(F.col("batch_id") == int(batch_id)).limit(1).count() > 0

    def read(
        self,
        table: str,
        schema: StructType | str,
        other_than: int | None = None,
        up_to: int | None = None,
        parts: list[int] | None = None,
    ) -> DataFrame:
        """Committed rows of ``table``, with the ``batch_id`` and ``position`` of their batch.

        ``schema`` is a ``StructType`` or a DDL string of the table's own columns. Rows of the
        batch ``other_than`` and of commits after the position ``up_to`` are left out. ``parts``
        restricts a table kept by order to those folders.
        """
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        full = StructType(list(schema.fields)).add("batch_id", LongType()).add("attempt", StringType())
        chosen = self.committed()
        if up_to is not None:
            chosen = chosen.where(F.col("position") <= up_to)
        if other_than is not None:
            chosen = chosen.where(F.col("batch_id") != int(other_than))
        if parts is None:
            data = self.stored(table, full)
        else:
            data = self.stored(table, full.add("part", IntegerType())).where(F.col("part").isin(parts)).drop("part")
        return data.join(chosen, ["batch_id", "attempt"]).select(*schema.fieldNames(), "batch_id", "position")

    def written(self, table: str, schema: str, attempt: str) -> DataFrame:
        """Rows that an attempt has appended to ``table``, committed or not."""
        full = StructType.fromDDL(schema).add("attempt", StringType())
        return self.stored(table, full).where(F.col("attempt") == attempt).drop("attempt")

    def stored(self, table: str, schema: StructType) -> DataFrame:
        """A stored table; one that no batch has written yet is empty, any other fault is raised."""
        try:
            found = self.spark.read.schema(schema).parquet(f"{self.root}/{table}")
        except AnalysisException as fault:
            if fault.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)
        return found.select(*schema.fieldNames())
