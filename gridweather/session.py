"""Spark session settings the gridweather jobs are designed for.

``build_session`` is a convenience for scripts; on a managed cluster apply
:func:`recommended_conf` to the cluster's own session instead.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Target bytes of shuffled data per reduce task after adaptive coalescing.
ADVISORY_PARTITION_BYTES = 128 * 1024 * 1024


def shuffle_partitions(input_bytes: int, cores: int) -> int:
    """Initial shuffle partitions: enough for ~128 MB per task, at least 2 per core.

    Adaptive execution then coalesces small partitions and splits skewed
    ones, so this only has to be an upper bound of the right order.
    """
    by_size = -(-input_bytes // ADVISORY_PARTITION_BYTES)
    return int(max(2 * cores, by_size))


def recommended_conf(input_bytes: int = 0, cores: int = 8) -> dict[str, str]:
    """Configuration for the refresh and analysis jobs at the given input size."""
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions(input_bytes, cores)),
        "spark.sql.files.maxPartitionBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.optimizer.dynamicPartitionPruning.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "static",
        "spark.sql.parquet.filterPushdown": "true",
    }


def build_session(app_name: str = "gridweather", master: str | None = None,
                  input_bytes: int = 0, cores: int = 8, **extra: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**recommended_conf(input_bytes, cores), **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
