"""Monthly periods.

A period is a month numbered ``year * 12 + (month - 1)``, so consecutive months
differ by one. Wide tables name their month columns after a date
(``value_2000_01_31``); the month is taken from that name, never from column
position.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month-end value columns of the wide home-value table: value_YYYY_MM_DD.
MONTH_COLUMN_PATTERN = re.compile(r"^value_(\d{4})_(\d{2})_(\d{2})$")


@dataclass(frozen=True)
class MonthColumn:
    name: str
    year: int
    month: int
    day: int

    @property
    def period(self) -> int:
        return self.year * 12 + self.month - 1


def month_columns(columns: list[str]) -> dict[int, MonthColumn]:
    """Map each period to the column holding that month's level.

    When a month has several dated columns the latest date in the month (its
    month-end) is the month's level.
    """
    found: dict[int, MonthColumn] = {}
    for name in columns:
        m = MONTH_COLUMN_PATTERN.match(name)
        if not m:
            continue
        year, month, day = (int(g) for g in m.groups())
        if not 1 <= month <= 12:
            continue
        col = MonthColumn(name, year, month, day)
        prev = found.get(col.period)
        if prev is None or col.day > prev.day:
            found[col.period] = col
    return found


def period_index(year: Column | str, month: Column | str) -> Column:
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return y * 12 + m - 1


def period_year(period: Column) -> Column:
    return F.floor(period / 12).cast("int")


def period_month(period: Column) -> Column:
    return (F.pmod(period, F.lit(12)) + 1).cast("int")
