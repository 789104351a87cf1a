"""Column expressions: pure JVM-side building blocks for the operators.

Everything here returns a ``Column`` so that it stays inside whole-stage
code generation; nothing evaluates Python per row.
"""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Risk grades in increasing severity; their position is the rank used to pick
# the worst grade.  Text outside this list ranks 0 like LOW.
RISK_LEVELS = ("LOW", "MEDIUM", "HIGH", "CRITICAL")

# Load-to-capacity ratio thresholds: below 0.70 LOW, below 0.85 MEDIUM,
# below 0.95 HIGH, else CRITICAL.
RISK_THRESHOLDS = (0.70, 0.85, 0.95)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes SQL NULL, so aggregates and comparisons skip it."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def hour_floor(ts) -> Column:
    """Floor a naive ``timestamp_ntz`` to its clock hour, with no time-zone shift."""
    ts = _col(ts)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def is_on_quarter_hour(ts) -> Column:
    """True when a naive timestamp lies exactly on a 15-minute boundary."""
    ts = _col(ts)
    whole_minute = F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.lit(0)
    )
    return (F.minute(ts) % 15 == 0) & (ts == whole_minute)


def weekday(ts) -> Column:
    """Day of week with Monday 0 and Sunday 6."""
    return F.weekday(_col(ts))


def normalize_feeder_key(c) -> Column:
    """Canonical ``F``-number form of a loosely written feeder id.

    Strip surrounding white space and upper-case.  A 3-character value that
    starts with ``F`` is kept; otherwise its ASCII digits are read as an
    integer n (none means 1) and written ``F`` plus n zero-padded to two digits.
    NULL stays NULL.
    """
    c = _col(c)
    s = F.upper(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
    digits = F.regexp_replace(s, "[^0-9]", "")
    stripped = F.regexp_replace(digits, "^0+", "")
    number = (
        F.when(digits == "", F.lit("1"))
        .when(stripped == "", F.lit("0"))
        .otherwise(stripped)
    )
    padded = F.when(F.length(number) < 2, F.lpad(number, 2, "0")).otherwise(number)
    keep = (F.length(s) == 3) & s.startswith("F")
    # Nearly all ids are canonical, and looking for that is much cheaper than rewriting them.
    return F.when(c.rlike(r"^F[0-9]{2}\z"), c).when(c.isNull(), F.lit(None).cast("string")).when(keep, s).otherwise(
        F.concat(F.lit("F"), padded)
    )


def risk_level_for(load, capacity) -> Column:
    """Grade load against capacity; a missing capacity counts as 0."""
    cap = F.coalesce(_col(capacity).cast("double"), F.lit(0.0))
    ratio = _col(load) / F.greatest(cap, F.lit(1e-6))
    low, medium, high = RISK_THRESHOLDS
    return (
        F.when(ratio < low, "LOW")
        .when(ratio < medium, "MEDIUM")
        .when(ratio < high, "HIGH")
        .otherwise("CRITICAL")
    )


def risk_ratio(load, capacity) -> Column:
    cap = F.coalesce(_col(capacity).cast("double"), F.lit(0.0))
    return _col(load) / F.greatest(cap, F.lit(1e-6))


def risk_rank(level) -> Column:
    """LOW 0, MEDIUM 1, HIGH 2, CRITICAL 3; unknown text 0."""
    level = _col(level)
    expr = F.lit(0)
    for rank, name in enumerate(RISK_LEVELS):
        expr = F.when(level == name, F.lit(rank)).otherwise(expr)
    return expr


def _round_half_up_scaled(x: Column, decimals: int) -> Column:
    """round(|x| * 10^d) half up, decided on the exact binary value of x.

    x * 10^d is split into its rounded product and the exact rounding error
    (Dekker's two-product with a Veltkamp split), so a product that lands on
    .5 only because of rounding is recognised as lying below or above it.
    """
    scale = float(10**decimals)
    a = F.abs(x)
    p = a * F.lit(scale)
    c = a * F.lit(134217729.0)
    hi = c - (c - a)
    lo = a - hi
    err = (hi * F.lit(scale) - p) + lo * F.lit(scale)
    k = F.floor(p)
    frac = p - k
    up = (frac > 0.5) | ((frac == 0.5) & (err >= 0))
    return F.when(up, k + 1).otherwise(k).cast("decimal(38,0)")


def format_half_up(c, decimals: int) -> Column:
    """Fixed-point text of a double, rounded half away from zero on its exact value.

    NULL gives NULL.  This matches decimal rounding of the double's exact
    binary expansion (2.675 is stored just below 2.675 and becomes 2.67).
    """
    x = _col(c).cast("double")
    n = _round_half_up_scaled(x, decimals)
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    if decimals == 0:
        body = n.cast("string")
    else:
        unit = F.lit(10**decimals).cast("decimal(38,0)")
        whole = F.floor(n / unit).cast("decimal(38,0)")
        part = (n - whole * unit).cast("decimal(38,0)").cast("string")
        body = F.concat(whole.cast("string"), F.lit("."), F.lpad(part, decimals, "0"))
    return F.when(x.isNull(), F.lit(None).cast("string")).otherwise(F.concat(sign, body))
