"""orderlens: order, revenue and customer analytics for a marketplace's order exports, on Spark.

The library is a set of plain functions from DataFrames to DataFrames:

* ``orderlens.sources`` reads and writes the raw tables (Parquet and headed CSV) with
  declared schemas, and names the shared storage folder for stored tables.
* ``orderlens.functions`` holds column expressions: time differences, ratios, rounding,
  currency text and the segment rules.
* ``orderlens.operators`` holds the table-level work: cleaning, the wide order fact,
  profiling, revenue reports, distributions, exact and approximate quantiles, and RFM
  segmentation.
* ``orderlens.plans`` composes operators into jobs that read a folder of raw tables.
* ``orderlens.streaming`` keeps results current while raw rows keep arriving.
"""

__version__ = "0.1.0"
