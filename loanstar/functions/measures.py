"""Keys, categories and loan measures as Column expressions.

Hashed surrogate keys, the gender mapping, arrears buckets, the default label, the at-risk
ratio and the calendar helpers used by the mart and the model datasets.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text hashed in place of a NULL key field, and the separator between key fields.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"
KEY_SEPARATOR = "-"

# Gender codes (after upper-casing and trimming) and the labels the dimension stores.
GENDER_LABELS = {"MALE": "Male", "FEMALE": "Female"}
UNKNOWN_GENDER = "Unknown"

# Arrears buckets: name, lower bound (inclusive) and upper bound (exclusive) of days past due.
ARREARS_BUCKETS = (
    ("par_0", None, 1),
    ("par_30", 1, 30),
    ("par_60", 30, 60),
    ("par_90", 60, None),
)
# Days past due from which a loan counts as in default.
DEFAULT_DAYS = 60


def surrogate_key(*cols: Column) -> Column:
    """Lower-case hex MD5 of the fields as text joined by ``-``; a NULL field hashes as a fixed text."""
    parts = [F.coalesce(c.cast("string"), F.lit(NULL_KEY_TEXT)) for c in cols]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))


def map_category(col: Column, mapping: Mapping[str, str], default: str) -> Column:
    """Map exact values through ``mapping``; every other value, NULL included, becomes ``default``."""
    expr = None
    for raw, label in mapping.items():
        expr = F.when(col == raw, F.lit(label)) if expr is None else expr.when(col == raw, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def gender_label(col: Column) -> Column:
    """``MALE`` -> ``Male``, ``FEMALE`` -> ``Female``, anything else (``M``, ``F``, NULL) -> ``Unknown``."""
    return map_category(col, GENDER_LABELS, UNKNOWN_GENDER)


def bucket_condition(days: Column, lower: int | None, upper: int | None) -> Column:
    """True when known ``days`` lie in [lower, upper); an open end is unbounded."""
    cond = days.isNotNull()
    if lower is not None:
        cond = cond & (days >= lower)
    if upper is not None:
        cond = cond & (days < upper)
    return cond


def arrears_buckets(days: Column) -> list[Column]:
    """Four columns ``par_0 .. par_90``: the days copied into the one bucket they fall in, else NULL."""
    return [F.when(bucket_condition(days, lo, hi), days).alias(name) for name, lo, hi in ARREARS_BUCKETS]


def arrears_bucket_name(days: Column) -> Column:
    """Name of the bucket ``days`` falls in, or ``'unknown'`` when days are NULL."""
    expr = F.when(days.isNull(), F.lit("unknown"))
    for name, lo, hi in ARREARS_BUCKETS:
        expr = expr.when(bucket_condition(days, lo, hi), F.lit(name))
    return expr


def default_status(days: Column, threshold: int = DEFAULT_DAYS) -> Column:
    """1 when days past due reach ``threshold``, else 0; unknown arrears count as performing."""
    return F.when(days >= threshold, F.lit(1)).otherwise(F.lit(0))


def sum_or_zero(*cols: Column) -> Column:
    """Row-wise sum in which any NULL makes the whole result 0."""
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return F.coalesce(total, F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Exact division; NULL when the divisor is 0 or NULL."""
    return numerator / F.nullif(denominator, F.lit(0))


def round_decimal(col: Column, scale: int = 4, precision: int = 18) -> Column:
    """Round half away from zero to ``scale`` places, as ``decimal(precision, scale)``."""
    return F.round(col, scale).cast(f"decimal({precision},{scale})")


def par_ratio(par_30: Column, par_60: Column, par_90: Column, balance: Column) -> Column:
    """At-risk ratio as the warehouse defines it: bucket days summed (NULL sum -> 0) over balance."""
    return round_decimal(safe_divide(sum_or_zero(par_30, par_60, par_90), balance))


def balance_at_risk_ratio(days: Column, balance: Column) -> Column:
    """Share of the loan's balance that is overdue: 1 when any day is overdue, else 0; NULL when
    the balance is 0 or NULL."""
    overdue = F.when(days >= 1, F.lit(1)).otherwise(F.lit(0))
    return F.when(F.nullif(balance, F.lit(0)).isNotNull(), overdue.cast("decimal(18,4)"))


def year_month(col: Column) -> tuple[Column, Column]:
    """Calendar year and month of a date, as integers."""
    return F.year(col).cast("int"), F.month(col).cast("int")


def as_date(value: str | dt.date | Column | None) -> Column:
    """A date literal from text or a date; ``None`` means the run date."""
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value.cast("date")
    return F.lit(str(value)).cast("date")


def observation_cutoff(as_of: str | dt.date | Column | None, months: int) -> Column:
    """``as_of`` minus ``months`` calendar months, the day clamped to that month's end."""
    return F.add_months(as_date(as_of), -months)


def age_in_years(birth: Column, as_of: Column) -> Column:
    """Whole years completed between ``birth`` and ``as_of``; a birthday on ``as_of`` counts."""
    before_birthday = (F.month(as_of) < F.month(birth)) | (
        (F.month(as_of) == F.month(birth)) & (F.dayofmonth(as_of) < F.dayofmonth(birth))
    )
    return (F.year(as_of) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz")))
