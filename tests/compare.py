"""Row comparison between a Spark result and expected rows."""

from __future__ import annotations

import decimal
import math


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


def _key(row):
    return tuple((v is not None, str(type(v).__name__), v if not isinstance(v, tuple) else str(v)) for v in row)


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def assert_rows_equal(actual, expected, ordered: bool = False, rel: float = 1e-12, sort_arrays: bool = False):
    """Compare two lists of row tuples as multisets (or sequences when ``ordered``), floats within ``rel``."""
    def prep(rows):
        out = []
        for r in rows:
            vals = [_norm(v) for v in r]
            if sort_arrays:
                vals = [tuple(sorted(v)) if isinstance(v, tuple) else v for v in vals]
            out.append(tuple(vals))
        return out

    a, e = prep(actual), prep(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"row {i}: width {len(x)} != {len(y)}"
        for j, (p, q) in enumerate(zip(x, y)):
            assert _close(p, q, rel), f"row {i} col {j}: {p!r} != {q!r}\n{x}\n{y}"
