"""Ordered threshold labels (temperature and rain bands)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPS = {
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
    "=": lambda c, v: c == v,
}


def band(value: Column, rules: Iterable[tuple[str, float, str]], default: str) -> Column:
    """Label of the first ``(op, threshold, label)`` rule that ``value`` meets.

    Rules are tested in order; null and everything unmatched get ``default``.
    """
    expr = None
    for op, threshold, label in rules:
        cond = _OPS[op](value, F.lit(threshold))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))
