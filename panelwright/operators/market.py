"""Home values of some counties against the whole market.

The market of a month is the plain mean over all counties. It has one row per month (and
span), however many counties there are, so it is always small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.operators.joins import checked_broadcast
from panelwright.operators.measures import MEASURE_KEYS
from panelwright.operators.prices import change_at, price_grid
from panelwright.operators.trends import beside_levels, growth_between

RECORDS = {"hottest": ("avg_temp_f", F.max), "coldest": ("avg_temp_f", F.min),
           "wettest": ("precip_inches", F.max), "driest": ("precip_inches", F.min)}
RATING_SUFFIX = "_RISKR"


def _finite(value: Column) -> Column:
    """Present and finite. NaN compares as greater than any number."""
    return F.abs(value) < float("inf")


def record_months(aligned: DataFrame) -> DataFrame:
    """(fips, year, month, kind) of every reading that is beyond all readings of earlier
    years for the same county and calendar month. The first reading sets no record.

    A window holds one row per year."""
    earlier = Window.partitionBy("fips", "month").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)

    def broken(kind: str) -> Column:
        column, most = RECORDS[kind]
        best = most(column).over(earlier)
        return F.when(F.col(column) > best if most is F.max else F.col(column) < best, F.lit(kind))

    kinds = aligned.select(*MEASURE_KEYS, F.array(*map(broken, RECORDS)).alias("kinds"))
    return kinds.select(*MEASURE_KEYS, F.explode(F.array_compact("kinds")).alias("kind"))


def response_after(events: DataFrame, home: DataFrame, months: int = 12) -> DataFrame:
    """How home values went on after ``events`` (fips INT, year, month, kind): one row per
    kind of record and months_after from 0 to ``months``.

    ``growth_pct`` is the mean growth from the month before the event until then, over the
    ``events`` that have both levels, and ``market_pct`` that of all counties in the same
    months. Events are added up by month before they meet the market."""
    spans = range(months + 1)

    def grown(rows: DataFrame, *keys: str) -> DataFrame:
        growth = [growth_between(F.col("levels"), F.col("at") - 1, F.col("at") + k) for k in spans]
        sums = F.array(*(F.struct(F.count(g).alias("n"), F.sum(g).alias("total")) for g in growth))
        return rows.groupBy(*keys, "at").agg(sums.alias("sums")).select(*keys, "at", F.posexplode("sums").alias("months_after", "of"))

    everyone = grown(price_grid(home).levels.select("levels", F.explode(F.sequence(F.lit(0), F.size("levels") - 1)).alias("at")))
    market = everyone.select("at", "months_after", F.try_divide("of.total", "of.n").alias("market"))
    seen = grown(beside_levels(events, home), "kind").join(checked_broadcast(market, 24), ["at", "months_after"])
    none = events.sparkSession.createDataFrame([(kind, k, 0, None, None) for kind in RECORDS for k in spans],
                                               "kind string, months_after int, n long, total double, market double")
    rows = none.unionByName(seen.select("kind", "months_after", "of.n", "of.total", (F.col("of.n") * F.col("market")).alias("market")))
    return rows.groupBy("kind", "months_after").agg(
        F.sum("n").alias("events"), F.try_divide(F.sum("total"), F.sum("n")).alias("growth_pct"),
        F.try_divide(F.sum("market"), F.sum("n")).alias("market_pct"))


def county_changes(home: DataFrame) -> DataFrame:
    """Per county with any finite monthly change of home values: how many there are, their
    sum, and the sum of the market's mean changes in the same months."""
    change = change_at(F.col("levels"), F.col("at"))
    at = F.explode(F.sequence(F.lit(0), F.size("levels") - 1)).alias("at")
    changes = price_grid(home).levels.select("fips", "levels", at).select("fips", "at", change.alias("change")).filter(_finite(F.col("change")))
    market = changes.groupBy("at").agg(F.avg("change").alias("market"))
    return changes.join(checked_broadcast(market, 16), "at").groupBy("fips").agg(
        F.count("*").alias("changes"), F.sum("change").alias("total"), F.sum("market").alias("market"))


def growth_by_rating(hazards: DataFrame, home: DataFrame) -> DataFrame:
    """Mean monthly change of home values by hazard ``prefix`` and risk ``rating``, beside
    the market's in the same months. ``hazards`` has STCOFIPS and ``<prefix>_RISKR``
    columns; a county with several rows is ambiguous and left out."""
    ratings = F.array(*(F.struct(F.lit(c.removesuffix(RATING_SUFFIX)).alias("prefix"), F.trim(c).alias("rating"))
                        for c in hazards.columns if c.endswith(RATING_SUFFIX)))
    single = (hazards.groupBy(F.col("STCOFIPS").alias("fips")).agg(F.count("*").alias("rows"), F.first(ratings).alias("ratings"))
              .filter("rows = 1"))
    rated = single.join(county_changes(home), "fips").select(F.inline("ratings"), "changes", "total", "market").filter("rating != ''")
    return rated.groupBy("prefix", "rating").agg(
        F.count("*").alias("counties"), F.sum("changes").alias("changes"),
        (F.sum("total") / F.sum("changes")).alias("mean_change"), (F.sum("market") / F.sum("changes")).alias("market_change"))
