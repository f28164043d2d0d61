"""Row-set comparison of Spark results with DuckDB results."""

import datetime as dt
import math
from decimal import Decimal


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        elif isinstance(v, Decimal):
            out.append((1, f"{float(v):.6g}"))
        elif isinstance(v, (int, bool)):
            out.append((1, f"{float(v):.6g}"))
        else:
            out.append((2, str(v)))
    return out


def same_value(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, Decimal)) or isinstance(b, (float, Decimal)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(actual, expected, columns, ordered=False, rel=1e-9):
    a = [tuple(norm_value(v) for v in r) for r in actual]
    e = [tuple(norm_value(v) for v in r) for r in expected]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a.sort(key=_sort_key)
        e.sort(key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, x, y in zip(columns, ra, re_):
            assert same_value(x, y, rel=rel), f"row {i} column {c}: {x!r} != {y!r}\n spark {ra}\n sql   {re_}"
