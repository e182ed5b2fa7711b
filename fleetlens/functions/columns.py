"""Column expressions shared by the telemetry models.

Each function takes and returns ``Column`` objects built from
``pyspark.sql.functions`` only, so every expression stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written for a NULL part of a surrogate key (the convention of the
# key macro the staging models use).
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"

# White space removed around ids: space, tab, line feed, carriage return,
# form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Remove surrounding white space, tabs included (``F.trim`` keeps tabs)."""
    return F.btrim(col(c), F.lit(WHITESPACE))


def null_if(c: str | Column, sentinel) -> Column:
    """Turn a sentinel value such as rpm ``-999`` into NULL, keeping the row."""
    return F.nullif(col(c), F.lit(sentinel))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL so aggregates skip it the way they skip NULL."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def is_missing(c: str | Column) -> Column:
    """True when a double is NULL or NaN."""
    return col(c).isNull() | F.isnan(col(c))


def utc_key_text(ts: str | Column) -> Column:
    """A timestamp as ``YYYY-MM-DD HH:MM:SS[.fraction]+00``.

    The fraction appears only when non-zero and loses trailing zeros, so the
    key text of an instant is stable however the time was written. Requires
    a UTC session time zone.
    """
    t = col(ts)
    micros = F.pmod(F.unix_micros(t), F.lit(1_000_000))
    fraction = F.regexp_replace(F.lpad(micros.cast("string"), 6, "0"), "0+$", "")
    return F.concat(
        F.date_format(t, "yyyy-MM-dd HH:mm:ss"),
        F.when(micros != 0, F.concat(F.lit("."), fraction)).otherwise(F.lit("")),
        F.lit("+00"),
    )


def surrogate_key(*parts: str | Column) -> Column:
    """Lower-case hex MD5 of the parts as text joined by ``-``.

    A NULL part is written as a fixed marker, so a NULL never collapses
    the key. Timestamp parts are rendered with :func:`utc_key_text`.
    """
    texts = [F.coalesce(col(p).cast("string"), F.lit(SURROGATE_NULL)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))


def theoretical_power(wind: str | Column) -> Column:
    """Half the cube of wind speed, rounded to two places.

    The formula has no rotor area, air density or unit conversion; the
    value is published as ``theoretical_power_mw`` but compares with kW.
    """
    return F.round(F.pow(col(wind).cast("double"), F.lit(3)) * F.lit(0.5), 2)


def kw_to_mw(kw: str | Column, precision: int = 2) -> Column:
    """kW to MW, rounded half away from zero on the shortest decimal text."""
    return F.round(col(kw) / F.lit(1000), precision)


def corrected_power(kw: str | Column, factor: float = 0.98) -> Column:
    """The rounded MW value times a correction factor, not rounded again."""
    return kw_to_mw(kw) * F.lit(factor)


def utc_date(ts: str | Column) -> Column:
    return F.to_date(col(ts))


def period_start(ts: str | Column, grain: str) -> Column:
    """First day of the UTC day, ISO week (Monday), month, quarter or year."""
    d = F.to_date(col(ts))
    if grain == "day":
        return d
    if grain == "week":
        return F.to_date(F.date_trunc("week", col(ts)))
    if grain in ("month", "quarter", "year"):
        return F.trunc(d, grain)
    raise ValueError(f"unknown grain {grain!r}")
