"""Reading the raw tables with declared types.

``conform`` binds the declared columns by name, casts them (text that is no number or timestamp
where one is due fails the job rather than turning into null), turns floating-point NaN into
null, and leaves other columns alone. Reads stay lazy, so Catalyst still prunes columns and pushes filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from orderlens.functions.columns import nan_to_null
from orderlens.sources.schemas import RAW_SCHEMAS, RAW_TABLES


class MissingColumnError(ValueError):
    """A required column is absent from a raw table."""


# Forms that text must have to be read as a number or a timestamp. Spark's own casts also take
# "5d" for a number and "2018" for a timestamp.
NUMBER_FORM = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
TIMESTAMP_FORM = r"^\s*\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?\s*$"


def parse_text(text: Column, dtype: str) -> Column:
    """Text as a number or timestamp; text that is neither fails the job, in any session mode.

    Whole numbers may be written with a zero fraction (``58.0``), as exports with gaps have them.
    """
    form = TIMESTAMP_FORM if dtype.startswith("timestamp") else NUMBER_FORM
    plain = F.regexp_replace(text, r"\.0+\s*$", "") if dtype in ("int", "bigint") else text
    value = F.when(text.rlike(form), plain.try_cast(dtype))
    failure = F.raise_error(F.concat(F.lit(f"not a valid {dtype}: "), text)).cast(dtype)
    return F.when(text.isNotNull() & value.isNull(), failure).otherwise(value)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast the declared columns of ``table`` by name; keep other columns as they are."""
    declared = dict(RAW_SCHEMAS[table])
    present = set(df.columns)
    missing = [c for c in declared if c not in present]
    if missing:
        raise MissingColumnError(f"{table}: required columns missing: {', '.join(missing)}")
    source_types = dict((f.name, f.dataType) for f in df.schema.fields)
    out = []
    for name in df.columns:
        col = F.col(f"`{name}`")
        if isinstance(source_types[name], (DoubleType, FloatType)):
            col = nan_to_null(col)
        if name in declared:
            dtype = declared[name]
            as_text = isinstance(source_types[name], StringType) and dtype != "string"
            col = parse_text(col, dtype) if as_text else col.cast(dtype)
        out.append(col.alias(name))
    return df.select(*out)


def table_path(folder: str, table: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{table}.{fmt}"


def read_raw_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``folder/<table>.parquet`` and conform it to the declared schema."""
    return conform(spark.read.parquet(table_path(folder, table)), table)


def load_raw_tables(
    spark: SparkSession, folder: str, tables: tuple[str, ...] | list[str] = RAW_TABLES
) -> dict[str, DataFrame]:
    """Read and conform each named raw table of ``folder``."""
    return {t: read_raw_table(spark, folder, t) for t in tables}


def read_if_stored(spark: SparkSession, folder: str, table: str) -> DataFrame | None:
    """``folder/<table>.parquet`` as it is, or None where the folder has no such table."""
    try:
        return spark.read.parquet(table_path(folder, table))
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_as_stored(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``folder/<table>.parquet`` with its stored types; only NaN becomes null.

    Profiling uses this view, so that types are reported as read.
    """
    df = spark.read.parquet(table_path(folder, table))
    cols = [
        nan_to_null(F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType))
        else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return df.select(*cols)


def load_as_stored(
    spark: SparkSession, folder: str, tables: tuple[str, ...] | list[str] = RAW_TABLES
) -> dict[str, DataFrame]:
    return {t: read_as_stored(spark, folder, t) for t in tables}
