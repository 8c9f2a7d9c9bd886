"""Aggregate statistics that stay defined on degenerate groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(x: Column, y: Column) -> Column:
    """Aggregate: sample Pearson correlation over rows with both values.

    Null, never an error, when fewer than two complete pairs exist or
    either side is constant.
    """
    both = x.isNotNull() & y.isNotNull()
    xs = F.when(both, x)
    ys = F.when(both, y)
    denom = F.stddev_samp(xs) * F.stddev_samp(ys)
    return F.when(denom > 0, F.try_divide(F.covar_samp(xs, ys), denom))
