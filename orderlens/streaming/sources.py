"""File streams of raw-table exports.

New export files land in a folder per table; a stream picks them up oldest first, so rows are
processed in file order. Columns are bound and typed by the same declared schemas as batch
reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlens.sources.tables import conform


def export_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A typed stream of the Parquet export files arriving in ``folder`` for ``table``.

    ``schema`` is the stored schema of the files; by default it is taken from the files
    already present.
    """
    if schema is None:
        schema = spark.read.parquet(folder).schema
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return conform(reader.parquet(folder), table)
