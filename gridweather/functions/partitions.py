"""How rows are dealt to tasks before they are grouped."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Rows with equal ``columns`` together, in as many parts as the session shuffles into.

    Grouping by these columns then needs no further shuffle.  The number is given, because
    Spark would merge parts by their compressed size, and groups take many times that in memory.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)
