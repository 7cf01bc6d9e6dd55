"""Headed CSV exports, as the order system delivers them and as the fact table is exported.

Reading binds columns by header name (an explicit Spark CSV schema would bind by position),
strips a byte-order mark from the first header, keeps line breaks inside quoted fields, reads
doubled quotes as one quote, keeps all other text byte for byte (spaces included), and maps an
empty field and the tokens below to null. A record with the wrong number of fields fails the
read. Declared types are then applied by ``conform``.

Any text field may hold a line break, so tables are read with ``multiLine``: each file is one
task's work. Large tables should therefore arrive as many files, all with the same header; a file
whose header differs from the others' fails the read rather than being bound by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.tables import conform, table_path

# Text read as a missing value, besides the empty field.
NULL_TOKENS = ["NA", "N/A", "NULL", "null", "NaN", "nan"]
BOM = "\ufeff"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def map_null_tokens(df: DataFrame) -> DataFrame:
    """String columns holding an empty string or one of ``NULL_TOKENS`` (exactly) become null."""
    cols = [
        F.when(F.col(f"`{f.name}`").isin(["", *NULL_TOKENS]), F.lit(None))
        .otherwise(F.col(f"`{f.name}`"))
        .alias(f.name)
        if f.dataType.simpleString() == "string"
        else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return df.select(*cols)


def _strip_bom(df: DataFrame) -> DataFrame:
    first = df.columns[0] if df.columns else None
    if first is not None and first.startswith(BOM):
        return df.withColumnRenamed(first, first[len(BOM):])
    return df


def read_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read headed CSV at ``path`` into string columns named by the header."""
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", multiline)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        # Parse every field, so that a bad record fails the read whichever columns are used.
        .option("columnPruning", False)
        # Compare every file's header with the columns, which the first file names.
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    return map_null_tokens(_strip_bom(df))


def read_csv_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``folder/<table>.csv`` (a file or a folder of files) with the table's declared types."""
    return conform(read_csv(spark, table_path(folder, table, "csv"), multiline=True), table)


def load_csv_tables(spark: SparkSession, folder: str, tables: tuple[str, ...] | list[str]) -> dict[str, DataFrame]:
    """Read each named raw table from its CSV export in ``folder``."""
    return {t: read_csv_table(spark, folder, t) for t in tables}


def export_csv(df: DataFrame, path: str, bom: bool = False) -> None:
    """Write ``df`` as headed CSV part files under ``path``, in parallel.

    Fields holding commas, quotes or line breaks are quoted, inner quotes doubled, nulls
    written as empty fields and timestamps as ``yyyy-MM-dd HH:mm:ss`` with a fraction only
    when there is one; spaces are kept.
    Each part carries the header, so the folder reads back as one table. With ``bom`` each
    part starts with a UTF-8 byte-order mark, as some exporting systems write.
    """
    # Zone-less timestamps as text: seconds, plus the fraction only when it is not zero.
    out = df.select(
        *[
            F.col(f"`{f.name}`").cast("string").alias(f.name)
            if f.dataType.simpleString() == "timestamp_ntz"
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )
    if bom and df.columns:
        out = out.withColumnRenamed(df.columns[0], BOM + df.columns[0])
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("escapeQuotes", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def csv_mismatches(original: DataFrame, read_back: DataFrame) -> DataFrame:
    """One row: records read back, and how many of them match no original row (multiset
    difference, after the null-token mapping is applied to the original too)."""
    mapped = map_null_tokens(original).select(*read_back.columns)
    diff = read_back.exceptAll(mapped)
    return read_back.agg(F.count("*").alias("row_count")).crossJoin(
        diff.agg(F.count("*").alias("mismatch_rows"))
    )

