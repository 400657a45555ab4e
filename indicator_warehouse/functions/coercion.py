"""Typing of locale-formatted feed text into dates and doubles.

Every function here returns a Column built from Spark's built-in expressions,
so the typing of billions of landed rows stays inside whole-stage codegen and
never crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal after commas became dots: optional sign, digits with an
# optional fraction or a leading-dot fraction, optional exponent. Blanks around
# it are allowed and dropped. Words such as NaN, inf or 0x1p3 never match.
PLAIN_DECIMAL = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"

# Day-first dates: one or two digits for day and month, four for the year.
DAY_FIRST_DATE = r"^\d{1,2}/\d{1,2}/\d{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal_text(text: Column | str) -> Column:
    """Locale number text to double: every comma becomes a dot, then the text
    must be a plain decimal or the result is NULL.

    Thousands marks are not understood ('1.234,56' is NULL, '1.234' is 1.234)
    and the result is never NaN or infinite, so a bad figure can never poison
    MIN, MAX or AVG downstream.
    """
    dotted = F.replace(_col(text).cast("string"), F.lit(","), F.lit("."))
    # The pattern admits only plain decimals with optional surrounding blanks,
    # which the cast trims; no extraction step is needed.
    parsed = F.when(dotted.rlike(PLAIN_DECIMAL), dotted.try_cast("double"))
    # Only an exponent beyond the double range can still fail: it reads as infinity.
    return F.when(F.abs(parsed) < F.lit(float("inf")), parsed)


def parse_day_first_date(text: Column | str) -> Column:
    """'d/M/yyyy' text, read whole, to a date; NULL unless a real calendar date."""
    t = _col(text)
    return F.when(t.rlike(DAY_FIRST_DATE), F.try_to_date(t, "d/M/yyyy"))


def parse_period_code(code: Column | str) -> Column:
    """Period code to the first day of its month.

    Characters 1-4 are the year and characters 5-6 the month (one digit
    allowed); anything after them is ignored. NULL unless a valid month.
    """
    c = _col(code).cast("string")
    year = F.substring(c, 1, 4)
    month = F.substring(c, 5, 2)
    valid = year.rlike(r"^\d{4}$") & month.rlike(r"^\d{1,2}$")
    return F.when(valid, F.try_to_date(F.concat_ws("-", year, month, F.lit("01")), "yyyy-M-dd"))
