"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, bool):
            out.append((1, str(v)))
        elif isinstance(v, (int, float)):
            out.append((2, round(float(v), 4)))
        else:
            out.append((3, str(v)))
    return tuple(out)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def diff_rows(left, right, rel=1e-9, ordered=False, limit=5):
    """List of human-readable differences between two row lists."""
    a = [tuple(_norm(v) for v in r) for r in left]
    b = [tuple(_norm(v) for v in r) for r in right]
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    if not ordered:
        a = sorted(a, key=_sort_key)
        b = sorted(b, key=_sort_key)
    for x, y in zip(a, b):
        if not (len(x) == len(y) and all(_close(p, q, rel) for p, q in zip(x, y))):
            problems.append(f"{x}\n   != {y}")
            if len(problems) >= limit:
                break
    return problems


def shuffled_rows(df) -> int:
    """How many rows ``df`` writes to its shuffles when it runs."""
    df.collect()
    todo, total = [df._jdf.queryExecution().executedPlan()], 0
    while todo:
        node = todo.pop()
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            todo.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            todo.append(node.plan())
        elif name == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        todo += [node.children().apply(i) for i in range(node.children().size())]
    return total


def groups_before_shuffle(df) -> bool:
    """Whether rows are grouped before their first shuffle; for plans without joins."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    last = {word: max((i for i, line in enumerate(lines) if word in line), default=-1) for word in ("Aggregate", "Exchange")}
    return last["Aggregate"] > last["Exchange"]
