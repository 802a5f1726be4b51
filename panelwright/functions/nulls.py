"""Missing values. Sources mark a missing reading either as NULL or as NaN; the
jobs treat both as NULL from the moment a column is read."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """The value with NaN turned into NULL (NULL stays NULL)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col.cast("double"), F.lit(None).cast("double"))


def zero_if_missing(c: Column | str) -> Column:
    """The value with NULL and NaN counted as 0.0."""
    return F.coalesce(nan_to_null(c), F.lit(0.0))
