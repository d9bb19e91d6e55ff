"""Reference SQL (DuckDB dialect) for the regression-tree summaries."""

_SUMMARY = """
WITH long AS (
  SELECT 0 AS feature, x0 AS v, y FROM tree_training_rows UNION ALL
  SELECT 1, x1, y FROM tree_training_rows UNION ALL
  SELECT 2, x2, y FROM tree_training_rows UNION ALL
  SELECT 3, x3, y FROM tree_training_rows UNION ALL
  SELECT 4, x4, y FROM tree_training_rows UNION ALL
  SELECT 5, x5, y FROM tree_training_rows
),
summary AS (
  SELECT CAST(feature AS INTEGER) AS feature,
         COUNT(*) FILTER (WHERE v IS NULL) AS nulls,
         CASE WHEN COUNT(*) FILTER (WHERE v IS NULL) = 0
              AND stddev_pop(v) > 0 AND stddev_pop(y) > 0
              THEN covar_pop(v, y) / (stddev_pop(v) * stddev_pop(y)) END AS correlation,
         CASE WHEN COUNT(*) FILTER (WHERE v IS NULL) = 0 THEN median(v) END AS median,
         CASE WHEN COUNT(*) FILTER (WHERE v IS NULL) = 0 THEN max(v) END AS max_value
  FROM long GROUP BY feature
)
"""

FEATURE_CORRELATIONS_SQL = _SUMMARY + """
SELECT feature, correlation,
       CAST(ROW_NUMBER() OVER (ORDER BY correlation IS NULL, round(abs(correlation), 9) DESC,
                               feature) AS INTEGER) AS rank
FROM summary
"""

FEATURE_MEDIANS_SQL = _SUMMARY + """
SELECT feature, CAST(median AS DOUBLE) AS median, max_value,
       coalesce(median < max_value, false) AS separates
FROM summary
"""

BEST_SPLIT_SQL = _SUMMARY + """
, chosen AS (
  SELECT feature, CAST(median AS DOUBLE) AS split, correlation FROM summary
  WHERE median < max_value AND correlation IS NOT NULL
    AND (SELECT COUNT(*) FROM tree_training_rows) > 10
    AND (SELECT min(y) < max(y) FROM tree_training_rows)
  ORDER BY round(abs(correlation), 9) DESC, feature LIMIT 1
)
SELECT c.feature, c.split, c.correlation,
       CAST(COUNT(*) FILTER (WHERE l.v <= c.split) AS BIGINT) AS n_left,
       CAST(COUNT(*) FILTER (WHERE l.v > c.split) AS BIGINT) AS n_right
FROM chosen c JOIN long l ON l.feature = c.feature
GROUP BY c.feature, c.split, c.correlation
"""
