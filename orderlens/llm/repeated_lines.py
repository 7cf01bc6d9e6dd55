"""Removal of lines that an earlier document has, with SQL functions only.

Documents are taken in batches of ascending doc_id. An index remembers the lines of all batches so
far as sorted runs of 128-bit line hashes, bucketed alike, so that a batch is merged with the runs
without moving them. Runs lie on levels: when a level is full, its runs are merged into one of the
next level, and a batch never meets more than a few.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.store import new_table_path, write_parquet

SHORTEST_LINE = 10  # characters; shorter lines always stay
BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HASH = ["h1", "h2"]
BATCHES = 4
RUNS_PER_LEVEL = 3


def line_key(line: Column) -> Column:
    """A line without blanks at its ends, A-Z lower-cased."""
    stripped = F.btrim(line, F.lit(BLANKS))
    plain = F.octet_length(stripped) == F.length(stripped)  # lower() is faster and does the same there
    return F.when(plain, F.lower(stripped)).otherwise(F.translate(stripped, UPPER, LOWER))


class LineRuns:
    """Hashes of the lines met so far. The tables live in the session's catalog until ``close``;
    their files stay in the shared folder."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []
        self.tables: list[str] = []

    def _store(self, hashes: DataFrame) -> str:
        """Store rows sorted by hash, one file a bucket."""
        name = f"line_run_{uuid.uuid4().hex}"
        path = new_table_path(self.spark, "line_runs")
        sorted_rows = hashes.repartition(self.buckets, *HASH).write.bucketBy(self.buckets, *HASH).sortBy(*HASH)
        sorted_rows.format("parquet").option("path", path).saveAsTable(name)
        self.tables.append(name)
        return name

    def add(self, lines: DataFrame) -> DataFrame:
        """Take in a batch of (doc, h1, h2); return the hashes of it that are repeated, each with its
        ``owner``: the batch's first document that has it, or null if an earlier batch has it."""
        met = lines.groupBy(*HASH).agg(F.min("doc").alias("owner"), (F.min("doc") < F.max("doc")).alias("shared"))
        batch = self.spark.table(self._store(met))
        runs = [self.spark.table(t) for level in self.levels for t in level]
        new = reduce(lambda rest, run: rest.join(run, HASH, "left_anti"), runs, batch).select(*HASH)
        run = self._store(new)
        self._place(run, 0)
        added = self.spark.table(run).withColumn("new", F.lit(True))
        return batch.join(added, HASH, "left").where("new is null or shared").select(
            *HASH, F.when(F.col("new"), F.col("owner")).alias("owner")
        )

    def _place(self, run: str, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == RUNS_PER_LEVEL:
            full, self.levels[level] = self.levels[level], []
            merged = reduce(DataFrame.unionAll, [self.spark.table(t) for t in full])  # no hash is in two runs
            self._place(self._store(merged), level + 1)

    def close(self) -> None:
        for name in self.tables:
            self.spark.sql(f"DROP TABLE {name}")


def _batch_of(docs: DataFrame, batches: int) -> Column:
    """The number of a document's batch; batches hold ranges of doc_id, about equally many each."""
    shares = [i / batches for i in range(1, batches)]
    bounds = docs.agg(F.percentile_approx("doc", shares)).first()[0] if shares else None
    return reduce(lambda n, b: n + (F.col("doc") > b).cast("int"), sorted(set(bounds or [])), F.lit(0))


def drop_repeated_lines(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Add ``kept_text``, ``n_lines`` and ``n_dropped`` to each row of ``docs`` (doc_id, text, ...).

    A line of ten characters or more that several documents have stays only in the one with the
    smallest doc_id, there as often as it stands. Blanks at its ends and the case of A-Z don't
    matter. Null and empty texts have one empty line. Rows with the same doc_id count as one
    document, and those without as the first. Columns with the added names are replaced; any
    others stay, whatever their names. An empty table stays empty.
    """
    spark = docs.sparkSession
    first = F.lit(-(2**63)).cast("bigint")
    text = F.coalesce("text", F.lit(""))
    kept_columns = docs.drop("kept_text", "n_lines", "n_dropped").columns
    # The text's hash tells rows with the same doc_id apart.
    rows = docs.select(
        F.coalesce("doc_id", first).alias("doc"),
        F.xxhash64(text).alias("version"),
        F.split(text, "\n", -1).alias("lines"),
        F.struct(*[F.col(f"`{c}`") for c in kept_columns]).alias("row"),
    )
    key = F.col("key")
    lines = (
        rows.select("doc", "version", F.posexplode("lines").alias("place", "line"))
        .select("doc", "version", "place", line_key(F.col("line")).alias("key"))
        .where(F.length(key) >= SHORTEST_LINE)
        .select("doc", "version", "place", F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"))
    )
    lines = write_parquet(lines, new_table_path(spark, "line_hashes"))
    lines = lines.withColumn("batch", _batch_of(lines, batches))
    index = LineRuns(spark)
    dropped = []
    for b in range(batches):
        batch = lines.where(F.col("batch") == b)
        repeated = index.add(batch)
        found = batch.join(repeated, HASH).where("owner is null or doc > owner").select("doc", "version", "place")
        dropped.append(write_parquet(found, new_table_path(spark, "dropped_lines")))
    index.close()
    places = reduce(DataFrame.unionAll, dropped).groupBy("doc", "version").agg(
        F.sort_array(F.collect_set("place")).alias("places")
    )
    # What stays is cut out between the dropped places, and before and after them.
    n = F.size("lines")
    cuts = F.concat(F.array(F.lit(-1)), F.coalesce("places", F.array().cast("array<int>")), F.array(n))
    stretches = F.transform(
        F.sequence(F.lit(1), F.size("cuts") - 1),
        lambda i: F.slice("lines", F.get("cuts", i - 1) + 2, F.get("cuts", i) - F.get("cuts", i - 1) - 1),
    )
    return (
        rows.join(places, ["doc", "version"], "left")
        .withColumn("cuts", cuts)
        .select(
            "row",
            F.array_join(F.flatten(stretches), "\n").alias("kept_text"),
            n.cast("long").alias("n_lines"),
            (F.size("cuts") - 2).cast("long").alias("n_dropped"),
        )
        .select("row.*", "kept_text", "n_lines", "n_dropped")
    )
