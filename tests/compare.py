"""Row-set comparison of Spark results with reference SQL results."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows(values) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in values), key=_key)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    return a == b


def same_rows(spark_rows, sql_rows) -> tuple[bool, str]:
    got, exp = rows(spark_rows), rows(sql_rows)
    if len(got) != len(exp):
        return False, f"{len(got)} rows from Spark, {len(exp)} from SQL"
    for g, e in zip(got, exp):
        if len(g) != len(e) or not all(close(x, y) for x, y in zip(g, e)):
            return False, f"first difference: {g} vs {e}"
    return True, ""
