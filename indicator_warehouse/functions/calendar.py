"""Calendar attributes derived from a reference date, all as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Portuguese month names in calendar order, as the period feed spells them in
# its labels ('março 2020').
PORTUGUESE_MONTHS = (
    "janeiro",
    "fevereiro",
    "março",
    "abril",
    "maio",
    "junho",
    "julho",
    "agosto",
    "setembro",
    "outubro",
    "novembro",
    "dezembro",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_month(date: Column | str) -> Column:
    """'yyyy-MM' text of a date, NULL for a NULL date."""
    return F.date_format(_col(date), "yyyy-MM")


def month_name(date: Column | str) -> Column:
    """Full English month name ('March')."""
    return F.date_format(_col(date), "MMMM")


def month_index(date: Column | str) -> Column:
    """Months since year 0: consecutive calendar months differ by exactly one,
    which lets range windows and sequences work in whole months."""
    d = _col(date)
    return F.year(d) * 12 + F.month(d) - 1


def month_index_from_text(ym: Column | str) -> Column:
    """Month index of 'yyyy-MM' text."""
    t = _col(ym)
    return F.substring(t, 1, 4).cast("int") * 12 + F.substring(t, 6, 2).cast("int") - 1


def month_text_from_index(idx: Column | str) -> Column:
    """'yyyy-MM' text of a month index."""
    i = _col(idx)
    return F.format_string("%04d-%02d", F.floor(i / 12).cast("int"), (F.pmod(i, F.lit(12)) + 1).cast("int"))


def with_calendar(df: DataFrame, date_column: str = "ref_date", with_month_name: bool = False) -> DataFrame:
    """Add year, month, calendar quarter and 'yyyy-MM' (and optionally the
    English month name) describing ``date_column``; a NULL date gives NULLs."""
    d = F.col(date_column)
    cols = {
        "year": F.year(d),
        "month": F.month(d),
        "quarter": F.quarter(d),
        "year_month": year_month(d),
    }
    if with_month_name:
        cols["month_name"] = month_name(d)
    return df.withColumns(cols)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def portuguese_month_label(date: Column | str) -> Column:
    """Expected period-feed label of a month: lower-case Portuguese month name,
    one space and the four-digit year ('março 2020')."""
    d = _col(date)
    names = F.array(*[F.lit(n) for n in PORTUGUESE_MONTHS])
    return F.concat(F.element_at(names, F.month(d)), F.lit(" "), F.date_format(d, "yyyy"))
