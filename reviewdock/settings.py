"""Spark session tuning. Jobs never modify settings or depend on them for correctness."""

from __future__ import annotations

from pyspark.sql import SparkSession


def apply_default_settings(spark: SparkSession) -> SparkSession:
    """Apply defaults for unset config keys. Call once, from the code that creates the session."""
    defaults = {
        # With Spark's default of one task per path, listing small files is slower than reading.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        # Multi-window writes have per-file overhead, so even a small shuffle should use all cores.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16kb",
        # Unlike legacy INT96 timestamps, this supports data skipping based on file statistics.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
