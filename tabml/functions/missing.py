"""Missing-value expressions.

Survey answers arrive as DOUBLE codes.  A blank answer is NULL, and a few cells
were exported as the text ``NaN`` and read back as a floating NaN; both mean
missing.  Spark compares NaN as equal to NaN and larger than any number, so
every job turns NaN into NULL before it compares or aggregates values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column | str) -> Column:
    """The value, or NULL when it is NULL or NaN; a string names a column."""
    if isinstance(col, str):  # one call instead of five: wide tables have hundreds of these
        return F.expr(f"nanvl(`{col}`, CAST(NULL AS DOUBLE))")
    return F.nanvl(col, F.lit(None).cast("double"))


def is_missing(col: Column | str) -> Column:
    """True when the value is NULL or NaN (never NULL itself)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | F.isnan(c)
