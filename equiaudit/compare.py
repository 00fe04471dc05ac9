"""Compare a Spark result with rows from another engine, order-insensitively.

Used to check jobs against their SQL statement of the result.  Floating
values are compared with a relative tolerance; rows are matched after
sorting on a normalised form, so row order never matters.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence


def _norm(v, digits: int):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (3, round(v, digits))
    if isinstance(v, int):
        return (3, float(v))
    if isinstance(v, (dt.datetime, dt.date)):
        return (4, v.isoformat())
    return (5, str(v))


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def diff_rows(left: Iterable[Sequence], right: Iterable[Sequence], rel: float = 1e-9,
              abs_tol: float = 1e-9, digits: int = 6, limit: int = 5) -> list[str]:
    """Differences between two row multisets; empty when they agree."""
    lk = sorted((tuple(r) for r in left), key=lambda r: tuple(_norm(v, digits) for v in r))
    rk = sorted((tuple(r) for r in right), key=lambda r: tuple(_norm(v, digits) for v in r))
    if len(lk) != len(rk):
        return [f"row count {len(lk)} != {len(rk)}"]
    out = []
    for a, b in zip(lk, rk):
        if len(a) != len(b) or not all(_close(x, y, rel, abs_tol) for x, y in zip(a, b)):
            out.append(f"{a} != {b}")
            if len(out) >= limit:
                break
    return out
