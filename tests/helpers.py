"""Comparison helpers: order-insensitive row sets with rounded floats."""

from __future__ import annotations

import datetime as dt
import math


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        try:
            return tuple(sorted((a, norm(b)) for a, b in v))
        except (TypeError, ValueError):
            return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str) -> tuple[list[tuple], list[str]]:
    res = con.execute(sql)
    out = sorted((tuple(norm(x) for x in r) for r in res.fetchall()), key=repr)
    return out, [d[0] for d in res.description]
