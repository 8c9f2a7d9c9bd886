"""Running totals in a given order that do not need a whole group in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridweather.llm.storage import stored


def running_total(rows: DataFrame, groups: list[str], order: list[str], value: Column, name: str) -> DataFrame:
    """Add column ``name``: the sum of ``value`` over the group's rows up to this one, in ``order``.

    Rows are dealt by range, so that a large group spans many parts.  Each part is summed on
    its own and starts from the total of the parts before it.  Nulls sort first and form a
    group of their own.  Rows equal in all of ``order`` follow each other in any order.
    """
    parts = stored(rows.withColumn(name, value.cast("long")).repartitionByRange(*groups, *order)
                   .withColumn("_part", F.spark_partition_id()), "ordered")
    sums = parts.groupBy("_part", *groups).agg(F.sum(name).alias("_sum"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # only the first group of a part can go on from the part before: one row per part at most
    carried = sums.withColumn("_before", F.sum("_sum").over(earlier)).where("_before is not null").select(
        F.col("_part").alias("_at"), "_before", *(F.col(g).alias(f"_of_{g}") for g in groups))
    same = reduce(Column.__and__, (F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in groups),
                  F.col("_part") == F.col("_at"))
    so_far = Window.partitionBy("_part", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = parts.withColumn(name, F.sum(name).over(so_far)).join(F.broadcast(carried), same, "left")
    return summed.withColumn(name, F.col(name) + F.coalesce("_before", F.lit(0))).select(*rows.columns, name)
