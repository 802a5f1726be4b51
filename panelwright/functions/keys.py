"""County keys.

A county is identified by a 5-digit code: the 2-digit state code times 1000 plus
the 3-digit county code. Sources deliver it either as a number (leading zero lost)
or as two separate parts. Inside the jobs the key is kept as that integer, so that
joins compare integers and every table is partitioned on the same key type; it is
rendered as 5-character zero-padded text only on output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_OK = "ok"
KEY_MISSING = "missing"
KEY_TOO_WIDE = "too_wide"

STATE_MAX = 99
COUNTY_MAX = 999


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def county_text(code: Column | str) -> Column:
    """Zero-pad a numeric county code to 5 characters ('01001').

    Unlike ``lpad`` this never truncates a wider value, so distinct codes always
    give distinct text. NULL stays NULL (``format_string`` alone would print it).
    """
    c = _col(code)
    return F.when(c.isNotNull(), F.format_string("%05d", c))


def county_key_status(state: Column | str, county: Column | str) -> Column:
    """'missing' when a part is NULL, 'too_wide' when a part is negative or wider
    than 2 (state) or 3 (county) digits, else 'ok'."""
    s, c = _col(state), _col(county)
    return (
        F.when(s.isNull() | c.isNull(), F.lit(KEY_MISSING))
        .when(
            (s < 0) | (c < 0) | (s > STATE_MAX) | (c > COUNTY_MAX),
            F.lit(KEY_TOO_WIDE),
        )
        .otherwise(F.lit(KEY_OK))
    )


def county_code_from_parts(state: Column | str, county: Column | str) -> Column:
    """The integer county code of two valid parts, NULL when they are not valid.

    For valid parts this is the number whose zero-padded text equals the state
    part padded to 2 followed by the county part padded to 3.
    """
    s, c = _col(state), _col(county)
    return F.when(
        county_key_status(s, c) == F.lit(KEY_OK), s.cast("int") * 1000 + c.cast("int")
    )
