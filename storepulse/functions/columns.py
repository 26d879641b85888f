"""Column expressions shared by every job.

All arithmetic that decides a tier is exact: ratios of counts or money are
rounded with integer arithmetic instead of rounding a double, so the same
input always lands on the same side of a threshold on any engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse import config


def col_of(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_country(col: Column | str) -> Column:
    """Trim and lower-case a country code and map three-letter aliases to two letters."""
    c = F.lower(F.trim(col_of(col)))
    out = None
    for alias, code in config.COUNTRY_ALIASES.items():
        out = F.when(c == alias, F.lit(code)) if out is None else out.when(c == alias, F.lit(code))
    return out.otherwise(c)


def trim_space(col: Column | str) -> Column:
    """Strip outer white space (tabs and newlines too), keeping inner text."""
    return F.regexp_replace(col_of(col), r"^\s+|\s+$", "")


def _int38(col: Column) -> Column:
    return col.cast("decimal(38,0)")


def _lit38(value: int) -> Column:
    return F.lit(value).cast("decimal(38,0)")


def ratio_half_up(
    num: Column | str,
    den: Column | str,
    places: int,
    *,
    mult: int = 100,
    num_scale: int = 0,
    den_scale: int = 0,
) -> Column:
    """``mult * num / den`` rounded half away from zero to ``places`` decimals, as a double.

    ``num`` and ``den`` must hold exact values with at most ``num_scale`` and
    ``den_scale`` decimals (counts have scale 0, money columns scale 4).  Both
    are lifted to whole numbers and the quotient is rounded by integer division,
    ``(2*n + d) div (2*d)``, so no binary rounding is involved.  NULL when
    ``den`` is NULL or not positive, or when ``num`` is NULL.
    """
    n_raw, d_raw = col_of(num), col_of(den)
    n = _int38(F.abs(n_raw) * F.lit(10**num_scale))
    d = _int38(d_raw * F.lit(10**den_scale))
    e = den_scale - num_scale + places
    if e >= 0:
        top = n * _lit38(2 * mult * 10**e) + d
        bottom = d * _lit38(2)
    else:
        top = n * _lit38(2 * mult) + d * _lit38(10 ** (-e))
        bottom = d * _lit38(2 * 10 ** (-e))
    q = F.when(d_raw > 0, F.call_function("div", top, bottom))
    signed = F.when(n_raw < 0, -q).otherwise(q)
    return signed.cast("double") / F.lit(float(10**places))


def pct(num: Column | str, den: Column | str, places: int) -> Column:
    """100*num/den for counts, rounded half away from zero; NULL when den is 0 or NULL."""
    return ratio_half_up(num, den, places)


def round_money(col: Column | str, places: int) -> Column:
    """Round an exact decimal half away from zero and return it as a double."""
    return F.round(col_of(col).cast("decimal(38,4)"), places).cast("double")


def rate_per_hour(qty: Column | str, seconds: Column | str) -> Column:
    """Unrounded items per hour, 3600*qty/seconds; NULL unless seconds > 0."""
    s = col_of(seconds)
    return F.when(s > 0, (F.lit(3600) * col_of(qty)).cast("double") / s.cast("double"))


def rate_per_hour_rounded(qty: Column | str, seconds: Column | str, places: int) -> Column:
    """Items per hour rounded exactly, half away from zero, from the whole-number inputs."""
    return ratio_half_up(qty, seconds, places, mult=3600)


def utc_day(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), col_of(ts).cast("timestamp_ntz")))
