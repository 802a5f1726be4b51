"""Reference SQL for the analyses in ``effect_jobs``, in DuckDB's dialect over views
named as the source tables."""

from panelwright.plans.panel_sql import PANEL_DEFINITIONS

COUNTY_WARMING_AND_GROWTH_SQL = PANEL_DEFINITIONS + """
, yearly AS (
  SELECT fips, year, avg(avg_temp_f) AS mean, count(avg_temp_f) = 12 AS complete FROM avg_k GROUP BY fips, year
), warming AS (
  SELECT fips, count(*) FILTER (complete) AS complete_years,
         CASE WHEN count(*) FILTER (complete) > 1 THEN 10 * regr_slope(mean, year) FILTER (complete) END AS warming_f_per_decade
  FROM yearly GROUP BY fips
), usable AS (
  SELECT county, period, level FROM levels WHERE level > 0 AND isfinite(level)
), ends AS (
  SELECT county, arg_min(level, period) AS a, arg_max(level, period) AS b, max(period) - min(period) AS k
  FROM usable GROUP BY county HAVING count(*) > 1
)
SELECT lpad(CAST(w.fips AS VARCHAR), 5, '0') AS fips, w.complete_years, w.warming_f_per_decade,
       h.total_events, h.drought_severity, h.flood_risk_score, (pow(b / a, 12.0 / k) - 1) * 100 AS growth_pct_per_year
FROM warming w LEFT JOIN hz h ON h.STCOFIPS = w.fips LEFT JOIN ends e ON e.county = w.fips
"""

GROWTH_BY_HAZARD_RATING_SQL = PANEL_DEFINITIONS + """
, finite AS (
  SELECT county, period, price_change AS x, avg(price_change) OVER (PARTITION BY period) AS market
  FROM change WHERE isfinite(price_change)
), single AS (
  SELECT STCOFIPS, COLUMNS('_RISKR$') FROM county_hazards
  WHERE STCOFIPS IN (SELECT STCOFIPS FROM county_hazards GROUP BY STCOFIPS HAVING count(*) = 1)
), ratings AS (
  SELECT STCOFIPS, left(col, length(col) - 6) AS prefix, trim(rating) AS rating
  FROM single UNPIVOT (rating FOR col IN (COLUMNS('_RISKR$')))
), names AS (
  SELECT upper(trim(Prefix)) AS prefix, arg_min(trim(Hazard), OID_) AS hazard FROM hazard_info GROUP BY 1
)
SELECT r.prefix, any_value(n.hazard) AS hazard, r.rating, count(DISTINCT f.county) AS counties, count(*) AS changes,
       avg(f.x) AS mean_change, avg(f.market) AS market_change
FROM ratings r JOIN finite f ON f.county = r.STCOFIPS LEFT JOIN names n ON n.prefix = r.prefix
WHERE r.rating <> '' GROUP BY r.prefix, r.rating
"""

RECORD_MONTH_PRICE_RESPONSE_SQL = PANEL_DEFINITIONS + """
, readings AS (
  SELECT a.fips, a.year * 12 + a.month - 1 AS period, a.avg_temp_f AS t, p.precip_inches AS r,
         max(t) OVER earlier AS t_max, min(t) OVER earlier AS t_min, max(r) OVER earlier AS r_max, min(r) OVER earlier AS r_min
  FROM avg_k a LEFT JOIN pr_k p USING (fips, year, month)
  WINDOW earlier AS (PARTITION BY a.fips, a.month ORDER BY a.year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), records AS (
  SELECT 'hottest' AS kind, fips, period FROM readings WHERE t > t_max
  UNION ALL SELECT 'coldest', fips, period FROM readings WHERE t < t_min
  UNION ALL SELECT 'wettest', fips, period FROM readings WHERE r > r_max
  UNION ALL SELECT 'driest', fips, period FROM readings WHERE r < r_min
), usable AS (
  SELECT county, period, level FROM levels WHERE level > 0 AND isfinite(level)
), growth AS (
  SELECT a.county, a.period + 1 AS period, b.period - a.period - 1 AS months_after, (b.level / a.level - 1) * 100 AS x
  FROM usable a JOIN usable b ON b.county = a.county AND b.period BETWEEN a.period + 1 AND a.period + 13
), market AS (
  SELECT period, months_after, avg(x) AS x FROM growth GROUP BY period, months_after
), seen AS (
  SELECT r.kind, g.months_after, g.x AS own, m.x AS market
  FROM records r JOIN growth g ON g.county = r.fips AND g.period = r.period
  JOIN market m ON m.period = g.period AND m.months_after = g.months_after
), report AS (
  SELECT kind, CAST(months_after AS INTEGER) AS months_after
  FROM (VALUES ('hottest'), ('coldest'), ('wettest'), ('driest')) k(kind), range(13) s(months_after)
)
SELECT kind, months_after, count(own) AS events, avg(own) AS growth_pct, avg(market) AS market_pct
FROM report LEFT JOIN seen USING (kind, months_after) GROUP BY kind, months_after
"""
