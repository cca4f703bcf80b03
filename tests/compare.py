"""Order-insensitive comparison of a Spark result with an expected result."""

import math
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def spark_rows(df):
    return list(df.columns), [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_same_rows(actual, expected, ordered: bool = False, rel: float = 1e-9):
    """``actual`` and ``expected`` are (columns, rows) pairs."""
    (acols, arows), (ecols, erows) = actual, expected
    assert acols == ecols, (acols, ecols)
    a = [tuple(_norm(v) for v in r) for r in arows]
    e = [tuple(_norm(v) for v in r) for r in erows]
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        float_cols = {i for row in a + e for i, v in enumerate(row) if isinstance(v, float)}

        def key(row):
            return _key(tuple(None if i in float_cols else v for i, v in enumerate(row)))
        a = sorted(a, key=key)
        e = sorted(e, key=key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert all(_close(x, y, rel) for x, y in zip(ra, re_)), f"row {i}: {ra} != {re_}"
