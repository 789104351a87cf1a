"""Row-set comparison with a relative tolerance on doubles."""
import math


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return repr(tuple(round(x, 6) if isinstance(x, float) else x for x in row))


def _close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def same_rows(want, got, rel=1e-9):
    w = sorted((tuple(_norm(x) for x in r) for r in want), key=_key)
    g = sorted((tuple(_norm(x) for x in r) for r in got), key=_key)
    if len(w) != len(g):
        return False, f"{len(w)} rows wanted, {len(g)} got"
    for a, b in zip(w, g):
        if not _close(a, b, rel):
            return False, f"first difference: {a} != {b}"
    return True, ""
