"""Session settings the jobs rely on.

Every setting is applied only where the session does not already set it, so a cluster's own
configuration always wins.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs assume: UTC wall-clock arithmetic on zone-less timestamps, ANSI casts that
# fail on bad text, and adaptive execution so that skewed join partitions are split at run
# time and small shuffles are coalesced.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Joins on the same key follow each other in the order fact; splitting a hot order in the
    # first one is worth another shuffle for the next.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set each of ``RECOMMENDED_CONF`` that the session leaves unset; return the session."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
