"""Reference SQL for the panel jobs, in DuckDB's dialect over views named as
the source tables. Each statement states what a job returns independently of
the Spark plan (long unpivots and self-joins instead of arrays and broadcast
lookups); tests compare the jobs with them."""

# Shared definitions: distinct measure keys, single-row hazard counties and the
# monthly home-value change of accepted counties.
PANEL_DEFINITIONS = """
WITH avg_k AS (
  SELECT fips, year, month,
         max(CASE WHEN isnan(avg_temp_f) THEN NULL ELSE avg_temp_f END) AS avg_temp_f
  FROM avg_temperature GROUP BY fips, year, month
), max_k AS (
  SELECT fips, year, month,
         max(CASE WHEN isnan(max_temp_f) THEN NULL ELSE max_temp_f END) AS max_temp_f
  FROM max_temperature GROUP BY fips, year, month
), min_k AS (
  SELECT fips, year, month,
         max(CASE WHEN isnan(min_temp_f) THEN NULL ELSE min_temp_f END) AS min_temp_f
  FROM min_temperature GROUP BY fips, year, month
), pr_k AS (
  SELECT fips, year, month,
         max(CASE WHEN isnan(precip_inches) THEN NULL ELSE precip_inches END) AS precip_inches
  FROM precipitation GROUP BY fips, year, month
), hz_rows AS (
  SELECT STCOFIPS,
         CAST(trunc(
           coalesce(CASE WHEN isnan(AVLN_EVNTS) THEN NULL ELSE AVLN_EVNTS END, 0.0)
         + coalesce(CASE WHEN isnan(CFLD_EVNTS) THEN NULL ELSE CFLD_EVNTS END, 0.0)
         + coalesce(CASE WHEN isnan(CWAV_EVNTS) THEN NULL ELSE CWAV_EVNTS END, 0.0)
         + coalesce(CASE WHEN isnan(DRGT_EVNTS) THEN NULL ELSE DRGT_EVNTS END, 0.0)
         + coalesce(CASE WHEN isnan(ERQK_EVNTS) THEN NULL ELSE ERQK_EVNTS END, 0.0)
         + coalesce(CASE WHEN isnan(HAIL_EVNTS) THEN NULL ELSE HAIL_EVNTS END, 0.0)
         + coalesce(CASE WHEN isnan(HWAV_EVNTS) THEN NULL ELSE HWAV_EVNTS END, 0.0)
         + coalesce(CASE WHEN isnan(HRCN_EVNTS) THEN NULL ELSE HRCN_EVNTS END, 0.0)
         + coalesce(CASE WHEN isnan(ISTM_EVNTS) THEN NULL ELSE ISTM_EVNTS END, 0.0)
         + coalesce(CASE WHEN isnan(LNDS_EVNTS) THEN NULL ELSE LNDS_EVNTS END, 0.0)
         + coalesce(CASE WHEN isnan(LTNG_EVNTS) THEN NULL ELSE LTNG_EVNTS END, 0.0)
         + coalesce(CASE WHEN isnan(RFLD_EVNTS) THEN NULL ELSE RFLD_EVNTS END, 0.0)
         + coalesce(CASE WHEN isnan(SWND_EVNTS) THEN NULL ELSE SWND_EVNTS END, 0.0)
         + coalesce(CASE WHEN isnan(TRND_EVNTS) THEN NULL ELSE TRND_EVNTS END, 0.0)
         + coalesce(CASE WHEN isnan(TSUN_EVNTS) THEN NULL ELSE TSUN_EVNTS END, 0.0)
         + coalesce(CASE WHEN isnan(VLCN_EVNTS) THEN NULL ELSE VLCN_EVNTS END, 0.0)
         + coalesce(CASE WHEN isnan(WFIR_EVNTS) THEN NULL ELSE WFIR_EVNTS END, 0.0)
         + coalesce(CASE WHEN isnan(WNTW_EVNTS) THEN NULL ELSE WNTW_EVNTS END, 0.0)
         ) AS INTEGER) AS total_events,
         CASE WHEN isnan(DRGT_AFREQ) THEN NULL ELSE DRGT_AFREQ END AS drought_severity,
         CASE WHEN isnan(RFLD_RISKS) THEN NULL ELSE RFLD_RISKS END AS flood_risk_score,
         count(*) OVER (PARTITION BY STCOFIPS) AS n
  FROM county_hazards
), hz AS (
  SELECT STCOFIPS, total_events, drought_severity, flood_risk_score FROM hz_rows WHERE n = 1
), hv_keyed AS (
  SELECT *, StateCodeFIPS * 1000 + MunicipalCodeFIPS AS county,
         count(*) OVER (PARTITION BY StateCodeFIPS, MunicipalCodeFIPS) AS n
  FROM home_values
  WHERE StateCodeFIPS BETWEEN 0 AND 99 AND MunicipalCodeFIPS BETWEEN 0 AND 999
), hv_wide AS (
  SELECT county, COLUMNS('^value_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM hv_keyed WHERE n = 1
), hv_long AS (
  SELECT * FROM hv_wide UNPIVOT INCLUDE NULLS (level FOR col IN (COLUMNS('^value_')))
), levels AS (
  SELECT county,
         CAST(substr(col, 7, 4) AS INTEGER) * 12 + CAST(substr(col, 12, 2) AS INTEGER) - 1 AS period,
         level
  FROM hv_long
), change AS (
  SELECT c.county, c.period, (c.level - p.level) / nullif(p.level, 0) * 100 AS price_change
  FROM levels c JOIN levels p ON p.county = c.county AND p.period = c.period - 1
)
"""

BUILD_PANEL_SQL = PANEL_DEFINITIONS + """
SELECT lpad(CAST(a.fips AS VARCHAR), 5, '0') AS fips, a.year, a.month,
       a.avg_temp_f, x.max_temp_f, n.min_temp_f, p.precip_inches,
       h.total_events, h.drought_severity, h.flood_risk_score, c.price_change
FROM avg_k a
LEFT JOIN max_k x USING (fips, year, month)
LEFT JOIN min_k n USING (fips, year, month)
LEFT JOIN pr_k p USING (fips, year, month)
LEFT JOIN hz h ON h.STCOFIPS = a.fips
LEFT JOIN change c ON c.county = a.fips AND c.period = a.year * 12 + a.month - 1
"""

LABELLED_PANEL_SQL = "SELECT * FROM (" + BUILD_PANEL_SQL + """
) WHERE price_change IS NOT NULL AND NOT isnan(price_change)
"""

PANEL_PREVIEW_SQL = "SELECT * FROM (" + BUILD_PANEL_SQL + """
) ORDER BY fips, year, month LIMIT 20
"""

TEMPERATURE_PRICE_SLICE_SQL = PANEL_DEFINITIONS + """
SELECT lpad(CAST(a.fips AS VARCHAR), 5, '0') AS fips, a.year, a.month, a.avg_temp_f,
       c.price_change
FROM avg_k a
LEFT JOIN change c ON c.county = a.fips AND c.period = a.year * 12 + a.month - 1
"""

CLIMATE_PANEL_SQL = PANEL_DEFINITIONS + """
SELECT lpad(CAST(a.fips AS VARCHAR), 5, '0') AS fips, a.year, a.month,
       a.avg_temp_f, x.max_temp_f, n.min_temp_f, p.precip_inches
FROM avg_k a
LEFT JOIN max_k x USING (fips, year, month)
LEFT JOIN min_k n USING (fips, year, month)
LEFT JOIN pr_k p USING (fips, year, month)
"""

ATTACH_ATTRIBUTES_SQL = PANEL_DEFINITIONS + """
SELECT lpad(CAST(a.fips AS VARCHAR), 5, '0') AS fips, a.year, a.month, a.avg_temp_f,
       h.total_events, h.drought_severity, h.flood_risk_score
FROM avg_k a LEFT JOIN hz h ON h.STCOFIPS = a.fips
"""

COUNTY_ATTRIBUTES_SQL = PANEL_DEFINITIONS + """
SELECT lpad(CAST(STCOFIPS AS VARCHAR), 5, '0') AS fips, CAST(max(n) AS BIGINT) AS rows,
       CASE WHEN max(n) = 1 THEN max(total_events) END AS total_events,
       CASE WHEN max(n) = 1 THEN max(drought_severity) END AS drought_severity,
       CASE WHEN max(n) = 1 THEN max(flood_risk_score) END AS flood_risk_score
FROM hz_rows GROUP BY STCOFIPS
"""

PRICE_CHANGE_SQL = PANEL_DEFINITIONS + """
SELECT lpad(CAST(c.county AS VARCHAR), 5, '0') AS fips,
       CAST(floor(c.period / 12) AS INTEGER) AS year,
       CAST(c.period % 12 + 1 AS INTEGER) AS month, c.price_change
FROM change c
"""

PRICE_LEVELS_LONG_SQL = PANEL_DEFINITIONS + """
SELECT lpad(CAST(county AS VARCHAR), 5, '0') AS fips,
       CAST(floor(period / 12) AS INTEGER) AS year,
       CAST(period % 12 + 1 AS INTEGER) AS month, level AS price_level
FROM levels
"""

PADDED_COUNTY_KEY_SQL = """
SELECT RegionID,
       CASE WHEN StateCodeFIPS BETWEEN 0 AND 99 AND MunicipalCodeFIPS BETWEEN 0 AND 999
            THEN lpad(CAST(StateCodeFIPS AS VARCHAR), 2, '0')
                 || lpad(CAST(MunicipalCodeFIPS AS VARCHAR), 3, '0') END AS fips,
       CASE WHEN StateCodeFIPS IS NULL OR MunicipalCodeFIPS IS NULL THEN 'missing'
            WHEN StateCodeFIPS NOT BETWEEN 0 AND 99 OR MunicipalCodeFIPS NOT BETWEEN 0 AND 999
            THEN 'too_wide' ELSE 'ok' END AS status
FROM home_values
"""

CLEAN_MEASURES_SQL = """
SELECT measure, fips, year, month, max(date) AS date, max(value) AS value,
       CAST(count(*) AS BIGINT) AS repeats
FROM (
  SELECT 'avg_temp_f' AS measure, fips, year, month, date,
         CASE WHEN isnan(avg_temp_f) THEN NULL ELSE avg_temp_f END AS value FROM avg_temperature
  UNION ALL
  SELECT 'max_temp_f', fips, year, month, date,
         CASE WHEN isnan(max_temp_f) THEN NULL ELSE max_temp_f END FROM max_temperature
  UNION ALL
  SELECT 'min_temp_f', fips, year, month, date,
         CASE WHEN isnan(min_temp_f) THEN NULL ELSE min_temp_f END FROM min_temperature
  UNION ALL
  SELECT 'precip_inches', fips, year, month, date,
         CASE WHEN isnan(precip_inches) THEN NULL ELSE precip_inches END FROM precipitation
) GROUP BY measure, fips, year, month
"""

DUPLICATE_COUNTY_ROWS_SQL = """
SELECT 'county_hazards' AS source, lpad(CAST(STCOFIPS AS VARCHAR), 5, '0') AS fips,
       CAST(count(*) AS BIGINT) AS rows
FROM county_hazards GROUP BY STCOFIPS HAVING count(*) > 1
UNION ALL
SELECT 'home_values', lpad(CAST(StateCodeFIPS AS VARCHAR), 2, '0')
       || lpad(CAST(MunicipalCodeFIPS AS VARCHAR), 3, '0'), CAST(count(*) AS BIGINT)
FROM home_values
WHERE StateCodeFIPS IS NOT NULL AND MunicipalCodeFIPS IS NOT NULL
GROUP BY StateCodeFIPS, MunicipalCodeFIPS HAVING count(*) > 1
"""

PANEL_NULL_PROFILE_SQL = """
WITH p AS (""" + BUILD_PANEL_SQL + """)
SELECT column_name, CAST(rows AS BIGINT) AS rows, CAST(nulls AS BIGINT) AS nulls,
       CAST(labelled_nulls AS BIGINT) AS labelled_nulls
FROM (
  SELECT 'avg_temp_f' AS column_name, count(*) AS rows, count(*) FILTER (avg_temp_f IS NULL) AS nulls,
         count(*) FILTER (avg_temp_f IS NULL AND price_change IS NOT NULL) AS labelled_nulls FROM p
  UNION ALL SELECT 'max_temp_f', count(*), count(*) FILTER (max_temp_f IS NULL),
         count(*) FILTER (max_temp_f IS NULL AND price_change IS NOT NULL) FROM p
  UNION ALL SELECT 'min_temp_f', count(*), count(*) FILTER (min_temp_f IS NULL),
         count(*) FILTER (min_temp_f IS NULL AND price_change IS NOT NULL) FROM p
  UNION ALL SELECT 'precip_inches', count(*), count(*) FILTER (precip_inches IS NULL),
         count(*) FILTER (precip_inches IS NULL AND price_change IS NOT NULL) FROM p
  UNION ALL SELECT 'total_events', count(*), count(*) FILTER (total_events IS NULL),
         count(*) FILTER (total_events IS NULL AND price_change IS NOT NULL) FROM p
  UNION ALL SELECT 'drought_severity', count(*), count(*) FILTER (drought_severity IS NULL),
         count(*) FILTER (drought_severity IS NULL AND price_change IS NOT NULL) FROM p
  UNION ALL SELECT 'flood_risk_score', count(*), count(*) FILTER (flood_risk_score IS NULL),
         count(*) FILTER (flood_risk_score IS NULL AND price_change IS NOT NULL) FROM p
  UNION ALL SELECT 'price_change', count(*), count(*) FILTER (price_change IS NULL),
         count(*) FILTER (price_change IS NULL AND price_change IS NOT NULL) FROM p
)
"""

ROW_COUNTS_SQL = """
WITH p AS (""" + BUILD_PANEL_SQL + """), c AS (
  SELECT count(*) AS panel_rows,
         count(*) FILTER (price_change IS NOT NULL AND NOT isnan(price_change)) AS labelled_rows
  FROM p
)
SELECT CAST(panel_rows AS BIGINT) AS panel_rows, CAST(labelled_rows AS BIGINT) AS labelled_rows,
       CAST(labelled_rows - (labelled_rows + 4) // 5 AS BIGINT) AS training_rows,
       CAST((labelled_rows + 4) // 5 AS BIGINT) AS validation_rows
FROM c
"""

SOURCE_MATCH_REPORT_SQL = PANEL_DEFINITIONS + """
, base AS (SELECT DISTINCT fips, year, month FROM avg_temperature),
src AS (
  SELECT 'max_temperature' AS source, fips, year, month FROM max_temperature
  UNION SELECT 'min_temperature', fips, year, month FROM min_temperature
  UNION SELECT 'precipitation', fips, year, month FROM precipitation
  UNION SELECT 'home_values', county, CAST(floor(period / 12) AS INTEGER),
               CAST(period % 12 + 1 AS INTEGER) FROM change
), sources AS (
  SELECT 'max_temperature' AS source UNION ALL SELECT 'min_temperature'
  UNION ALL SELECT 'precipitation' UNION ALL SELECT 'home_values'
)
SELECT s.source, (SELECT count(*) FROM base) AS base_keys,
       (SELECT count(*) FROM base b WHERE EXISTS (
           SELECT 1 FROM src x WHERE x.source = s.source AND x.fips = b.fips
             AND x.year = b.year AND x.month = b.month)) AS matched,
       (SELECT count(*) FROM src x WHERE x.source = s.source AND NOT EXISTS (
           SELECT 1 FROM base b WHERE x.fips = b.fips AND x.year = b.year
             AND x.month = b.month)) AS unmatched_source_keys
FROM sources s
UNION ALL
SELECT 'county_hazards', (SELECT count(*) FROM base),
       (SELECT count(*) FROM base b WHERE b.fips IN (SELECT STCOFIPS FROM county_hazards)),
       (SELECT count(DISTINCT STCOFIPS) FROM county_hazards
         WHERE STCOFIPS NOT IN (SELECT fips FROM base))
"""

HAZARD_PREFIX_CHECK_SQL = """
WITH info AS (
  SELECT upper(trim(Prefix)) AS prefix, arg_min(trim(Hazard), OID_) AS hazard
  FROM hazard_info WHERE Prefix IS NOT NULL GROUP BY upper(trim(Prefix))
), cols AS (
  SELECT DISTINCT left(column_name, length(column_name) - 6) AS prefix
  FROM (DESCRIBE county_hazards) WHERE column_name LIKE '%\\_EVNTS' ESCAPE '\\'
)
SELECT coalesce(i.prefix, c.prefix) AS prefix, i.hazard,
       i.prefix IS NOT NULL AS in_info, c.prefix IS NOT NULL AS has_events_column
FROM info i FULL OUTER JOIN cols c ON i.prefix = c.prefix
"""

STREAMING_MEASURE_DEDUPE_SQL = """
SELECT fips, max(date) AS date, year, month,
       max(CASE WHEN isnan(avg_temp_f) THEN NULL ELSE avg_temp_f END) AS avg_temp_f
FROM avg_temperature GROUP BY fips, year, month
"""

# Rows and delivered columns per source; a successful load has no missing
# required column.
LOAD_SOURCES_SQL = """
SELECT 'avg_temperature' AS source, CAST((SELECT count(*) FROM avg_temperature) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (DESCRIBE avg_temperature)) AS INTEGER) AS columns,
       CAST(0 AS INTEGER) AS missing_required
UNION ALL
SELECT 'max_temperature' AS source, CAST((SELECT count(*) FROM max_temperature) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (DESCRIBE max_temperature)) AS INTEGER) AS columns,
       CAST(0 AS INTEGER) AS missing_required
UNION ALL
SELECT 'min_temperature' AS source, CAST((SELECT count(*) FROM min_temperature) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (DESCRIBE min_temperature)) AS INTEGER) AS columns,
       CAST(0 AS INTEGER) AS missing_required
UNION ALL
SELECT 'precipitation' AS source, CAST((SELECT count(*) FROM precipitation) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (DESCRIBE precipitation)) AS INTEGER) AS columns,
       CAST(0 AS INTEGER) AS missing_required
UNION ALL
SELECT 'county_hazards' AS source, CAST((SELECT count(*) FROM county_hazards) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (DESCRIBE county_hazards)) AS INTEGER) AS columns,
       CAST(0 AS INTEGER) AS missing_required
UNION ALL
SELECT 'home_values' AS source, CAST((SELECT count(*) FROM home_values) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (DESCRIBE home_values)) AS INTEGER) AS columns,
       CAST(0 AS INTEGER) AS missing_required
UNION ALL
SELECT 'hazard_info' AS source, CAST((SELECT count(*) FROM hazard_info) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (DESCRIBE hazard_info)) AS INTEGER) AS columns,
       CAST(0 AS INTEGER) AS missing_required
UNION ALL
SELECT 'data_dictionary' AS source, CAST((SELECT count(*) FROM data_dictionary) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (DESCRIBE data_dictionary)) AS INTEGER) AS columns,
       CAST(0 AS INTEGER) AS missing_required
"""
