"""Reference SQL for the modelling jobs whose results are exact (DuckDB
dialect, views named as the source tables): the digest split, validation
batches, exact medians, imputed rows and the validation label range. Tests
compare the jobs with them."""

from panelwright.plans.panel_sql import BUILD_PANEL_SQL

# Labelled panel rows with their split digest and rank by digest.
RANKED_LABELLED = """
WITH p AS (""" + BUILD_PANEL_SQL + """),
l AS (SELECT * FROM p WHERE price_change IS NOT NULL AND NOT isnan(price_change)),
d AS (
  SELECT *, md5('42|' || fips || '|' || CAST(year AS VARCHAR) || '|' || CAST(month AS VARCHAR))
            AS digest
  FROM l
),
r AS (
  SELECT *, row_number() OVER (ORDER BY digest) AS rn, count(*) OVER () AS n FROM d
)
"""

TRAIN_VALIDATION_SPLIT_SQL = RANKED_LABELLED + """
SELECT fips, year, month,
       CASE WHEN rn <= (n + 4) // 5 THEN 'validation' ELSE 'train' END AS split
FROM r
"""

VALIDATION_BATCHES_SQL = RANKED_LABELLED + """
SELECT fips, year, month, CAST(rn - 1 AS BIGINT) AS position,
       CAST((rn - 1) // 32 AS BIGINT) AS batch
FROM r WHERE rn <= (n + 4) // 5
"""

LABEL_RANGE_SQL = RANKED_LABELLED + """
SELECT min(price_change) AS min_label, max(price_change) AS max_label
FROM r WHERE rn <= (n + 4) // 5
"""

# Exact medians of the seven features over labelled rows: the middle value, or
# the mean of the two middle values for an even count.
MEDIANS = RANKED_LABELLED + """,
v AS (
  SELECT feature, value FROM (
    UNPIVOT (SELECT avg_temp_f, max_temp_f, min_temp_f, precip_inches,
                    CAST(total_events AS DOUBLE) AS total_events,
                    drought_severity, flood_risk_score FROM r)
    ON avg_temp_f, max_temp_f, min_temp_f, precip_inches, total_events,
       drought_severity, flood_risk_score
    INTO NAME feature VALUE value)
  WHERE value IS NOT NULL AND NOT isnan(value)
),
o AS (
  SELECT feature, value,
         row_number() OVER (PARTITION BY feature ORDER BY value) AS k,
         count(*) OVER (PARTITION BY feature) AS c
  FROM v
),
m AS (
  SELECT feature,
         max(value) FILTER (WHERE k = (c + 1) // 2) AS lo,
         max(value) FILTER (WHERE k = c // 2 + 1) AS hi,
         CAST(max(c) AS BIGINT) AS non_null
  FROM o GROUP BY feature
)
"""

FEATURE_MEDIANS_SQL = MEDIANS + """
SELECT feature, CASE WHEN lo = hi THEN lo ELSE (lo + hi) / 2 END AS median, non_null FROM m
"""

IMPUTE_FEATURES_SQL = MEDIANS + """,
med AS (SELECT feature, CASE WHEN lo = hi THEN lo ELSE (lo + hi) / 2 END AS median FROM m)
SELECT fips, year, month,
  coalesce(CASE WHEN isnan(avg_temp_f) THEN NULL ELSE avg_temp_f END,
           (SELECT median FROM med WHERE feature = 'avg_temp_f')) AS avg_temp_f,
  coalesce(CASE WHEN isnan(max_temp_f) THEN NULL ELSE max_temp_f END,
           (SELECT median FROM med WHERE feature = 'max_temp_f')) AS max_temp_f,
  coalesce(CASE WHEN isnan(min_temp_f) THEN NULL ELSE min_temp_f END,
           (SELECT median FROM med WHERE feature = 'min_temp_f')) AS min_temp_f,
  coalesce(CASE WHEN isnan(precip_inches) THEN NULL ELSE precip_inches END,
           (SELECT median FROM med WHERE feature = 'precip_inches')) AS precip_inches,
  0.0 AS sea_level_change,
  coalesce(CAST(total_events AS DOUBLE),
           (SELECT median FROM med WHERE feature = 'total_events')) AS total_events,
  coalesce(CASE WHEN isnan(drought_severity) THEN NULL ELSE drought_severity END,
           (SELECT median FROM med WHERE feature = 'drought_severity')) AS drought_severity,
  coalesce(CASE WHEN isnan(flood_risk_score) THEN NULL ELSE flood_risk_score END,
           (SELECT median FROM med WHERE feature = 'flood_risk_score')) AS flood_risk_score,
  price_change
FROM r
"""
