"""Typed reads of staged text: guarded dates, rounded decimals and integers.

Each cast comes in two modes. ``strict=True`` stops the job at the first value that cannot be
cast (a data error the load must not hide); ``strict=False`` turns such a value into NULL.
The modes do not depend on the session's ANSI setting: failures are detected with ``try_cast``
and raised with ``raise_error``.

:func:`cast_failure` names why a value would fail, for quarantine reports that let a strict
build be fixed before it runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that starts with a calendar date written year-month-day.
ISO_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
# A plain decimal number, optionally signed, with optional fraction and exponent; spaces around it.
NUMBER_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
BOOLEAN_WORDS = ("true", "false")

INVALID_DATE = "invalid_date"
NOT_NUMERIC = "not_numeric"
OVERFLOW = "overflow"


def _fail_on(bad: Column, value: Column, message: str) -> Column:
    """``value``, except that a row where ``bad`` holds stops the job with ``message``."""
    return F.when(bad, F.raise_error(F.lit(message))).otherwise(value)


def looks_like_iso_date(col: Column) -> Column:
    """True when the text form begins with ``YYYY-MM-DD`` (a prefix test only)."""
    return col.cast("string").rlike(ISO_DATE_PREFIX)


def guarded_date(col: Column, strict: bool = True) -> Column:
    """The date named by a leading ``YYYY-MM-DD``, else NULL; a time of day is dropped.

    Text with that shape that names no real day (``2023-02-30``) fails when strict and is NULL
    otherwise. Other text (``n/a``, ``31/12/1980``) is NULL in both modes.
    """
    text = col.cast("string")
    shaped = looks_like_iso_date(text)
    parsed = F.substring(text, 1, 10).try_cast("date")
    value = F.when(shaped, parsed)
    if not strict:
        return value
    return _fail_on(shaped & parsed.isNull(), value, "invalid date in a strict cast")


def to_decimal(col: Column, precision: int, scale: int, strict: bool = True) -> Column:
    """Cast text to ``decimal(precision, scale)``, ignoring surrounding spaces.

    Rounds half away from zero (``1.005`` -> ``1.01``). Text that is no number, or a number too
    large for the type, fails when strict and is NULL otherwise.
    """
    text = F.trim(col.cast("string"))
    value = text.try_cast(f"decimal({precision},{scale})")
    if not strict:
        return value
    return _fail_on(col.isNotNull() & value.isNull(), value, f"value does not fit decimal({precision},{scale})")


def _boolean_or_number(col: Column) -> Column:
    text = F.lower(F.trim(col.cast("string")))
    return (
        F.when(text == "true", F.lit(1.0))
        .when(text == "false", F.lit(0.0))
        .when(text.rlike(NUMBER_TEXT), text.try_cast("double"))
    )


def to_int(col: Column, strict: bool = True) -> Column:
    """Cast text to an integer: ``true``/``false`` give 1/0, numbers round half to even.

    ``'650.5'`` gives 650, ``'651.5'`` gives 652. Other text, or a number beyond the integer
    range, fails when strict and is NULL otherwise.
    """
    value = F.bround(_boolean_or_number(col), 0).try_cast("int")
    if not strict:
        return value
    return _fail_on(col.isNotNull() & value.isNull(), value, "value does not fit an integer")


def cast_failure(col: Column, target: str) -> Column:
    """Why a non-NULL value would fail its strict cast, or NULL when it would not.

    ``target`` is ``'date'``, ``'int'`` or a ``'decimal(p,s)'`` type. Reasons are
    ``invalid_date``, ``not_numeric`` and ``overflow``.
    """
    text = col.cast("string")
    if target == "date":
        bad = looks_like_iso_date(text) & guarded_date(text, strict=False).isNull()
        return F.when(bad, F.lit(INVALID_DATE))
    if target == "int":
        lowered = F.lower(F.trim(text))
        numeric = text.rlike(NUMBER_TEXT) | lowered.isin(*BOOLEAN_WORDS)
        fits = to_int(text, strict=False).isNotNull()
    elif target.startswith("decimal"):
        precision, scale = (int(x) for x in target[target.index("(") + 1 : -1].split(","))
        numeric = text.rlike(NUMBER_TEXT)
        fits = to_decimal(text, precision, scale, strict=False).isNotNull()
    else:
        raise ValueError(f"no strict cast to {target}")
    return (
        F.when(text.isNull() | fits, F.lit(None).cast("string"))
        .when(numeric, F.lit(OVERFLOW))
        .otherwise(F.lit(NOT_NUMERIC))
    )
