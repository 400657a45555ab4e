"""Report rounding with halves away from zero."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(x: Column | str, scale: int = 2) -> Column:
    """Round a double to ``scale`` places, halves away from zero.

    The value first passes through DECIMAL(28,9), so a double such as 1.005
    (stored as 1.00499999...) rounds the way it is written. Values beyond the
    decimal's range fall back to a plain round.
    """
    c = _col(x)
    exact = F.round(c.try_cast("decimal(28,9)"), scale).cast("double")
    return F.when(c.isNotNull(), F.coalesce(exact, F.round(c, scale)))


def round_measures(df: DataFrame, columns: list[str], scale: int = 2) -> DataFrame:
    """Round every listed column of ``df`` in place."""
    return df.withColumns({c: round_half_away(c, scale) for c in columns})
