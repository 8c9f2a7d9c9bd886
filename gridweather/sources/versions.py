"""Parquet tables by path that are replaced without a moment of missing data.

Every change writes a new version folder next to the old ones and touches no
stored file.  A version counts once Spark has written its ``_SUCCESS`` marker, its
last act; one that was stopped before is never read.  Old versions stay, for
readers that still use them, until whoever keeps the storage removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "_version"


def _versions(spark: SparkSession, path: str, finished: bool) -> list[int]:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    found = [s.getPath() for s in files.listStatus(folder) if s.getPath().getName().startswith(f"{VERSION}=")]
    done = [p for p in found
            if not finished or files.exists(spark._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
    return sorted(int(p.getName().split("=")[1]) for p in done)


def write_version(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Store ``df`` as the newest version; with ``partition_by``, of the values it holds."""
    number = max(_versions(df.sparkSession, path, finished=False), default=0) + 1
    if partition_by:
        # rows of one value meet before the write, so a version has few files for each
        df = df.hint("rebalance", partition_by)
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(f"{path}/{VERSION}={number}")


def read_latest(spark: SparkSession, path: str, partition_by: str | None = None) -> DataFrame | None:
    """The table as of the last finished version, or None if there is none.

    With ``partition_by``, each of its values comes from the newest version that has it.
    """
    numbers = _versions(spark, path, finished=True)
    if not numbers:
        return None
    if not partition_by:
        return spark.read.parquet(f"{path}/{VERSION}={numbers[-1]}")
    rows = spark.read.option("basePath", path).parquet(*(f"{path}/{VERSION}={n}" for n in numbers))
    newest = rows.groupBy(partition_by).agg(F.max(VERSION).alias(VERSION))
    return rows.join(newest, [partition_by, VERSION], "left_semi").drop(VERSION)
