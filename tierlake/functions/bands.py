"""Derived columns of the silver layer: ages, integer readings and bands.

Every band is a list of strictly-greater-than thresholds tested in order; a
value equal to a threshold falls in the band below it, and NULL falls in the
default band.
"""

from __future__ import annotations

from datetime import date, datetime
from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands: (lower bound that the age must exceed, label), then the default.
AGE_STEPS = ((60, "senior"), (30, "adult"), (15, "young"))
AGE_DEFAULT = "child"

# Credit bands over the integer reading of the score text.
CREDIT_STEPS = ((800, "very_high"), (550, "high"), (350, "medium"), (150, "low"))
CREDIT_DEFAULT = "very_low"

# Vehicle bands over fixed model years (not relative to the run date).
VEHICLE_STEPS = ((2022, "current"), (2010, "recent"), (2000, "aging"))
VEHICLE_DEFAULT = "old"

# An integer reading: optional sign and digits, optionally a dot and more
# digits, with white space (space, tab, line feed, vertical tab, form feed,
# carriage return) around; group 1 is the signed integer part. The classes
# are spelled out so that every regular-expression engine reads them alike.
INTEGER_READING_PATTERN = r"^[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*$"

DAYS_PER_YEAR = 365.25


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def threshold_band(value, steps: Sequence[tuple[float, str]], default: str) -> Column:
    """Label of the first threshold that ``value`` strictly exceeds, else ``default``."""
    v = _col(value)
    expr = None
    for threshold, label in steps:
        cond = v > F.lit(threshold)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default) if expr is not None else F.lit(default)


def run_date(as_of: date | str | Column | None) -> Column:
    """The run date as a column; the current date when none is given."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of.cast("date")
    return F.lit(as_of if isinstance(as_of, date) else date.fromisoformat(as_of))


def stamp_time(df, column: str = "updated_at", as_of=None):
    """Stamp every row with one clock value: ``as_of`` if given, else the query's start time.

    Spark evaluates ``current_timestamp()`` once per query, so all rows of a
    run carry the same stamp.
    """
    if as_of is None:
        value = F.current_timestamp().cast("timestamp_ntz")
    elif isinstance(as_of, Column):
        value = as_of.cast("timestamp_ntz")
    else:
        value = F.lit(as_of if isinstance(as_of, datetime) else datetime.fromisoformat(str(as_of))
                      ).cast("timestamp_ntz")
    return df.withColumn(column, value)


def age_years(birth, as_of) -> Column:
    """Elapsed days from ``birth`` to ``as_of`` divided by 365.25, rounded down.

    This is not calendar age: born 1963-01-01 is 60 on 2024-01-01. Birth dates
    after the run date give negative ages and NULL gives NULL.
    """
    days = F.datediff(run_date(as_of), _col(birth))
    return F.floor(days / F.lit(DAYS_PER_YEAR)).cast("bigint")


def age_band(age) -> Column:
    """Age band of an age in whole years (NULL and negative ages are 'child')."""
    return threshold_band(age, AGE_STEPS, AGE_DEFAULT)


def lenient_int(text) -> Column:
    """Integer reading of a score text, or NULL when it has none.

    Surrounding white space is ignored; ``'801.9'`` reads 801, ``'+663'`` 663,
    ``'-5'`` -5. Text of any other form (``''``, ``'n/a'``, ``'1e3'``, ``'.5'``)
    and values outside the 32-bit range have no reading.
    """
    t = _col(text)
    digits = F.regexp_extract(t, INTEGER_READING_PATTERN, 1)
    return F.when(t.rlike(INTEGER_READING_PATTERN), digits.try_cast("int"))


def credit_band(score_text) -> Column:
    """Credit band of a score text, from its integer reading (no reading is 'very_low')."""
    return threshold_band(lenient_int(score_text), CREDIT_STEPS, CREDIT_DEFAULT)


def vehicle_band(year) -> Column:
    """Vehicle band of a model year over fixed years (NULL is 'old')."""
    return threshold_band(year, VEHICLE_STEPS, VEHICLE_DEFAULT)
