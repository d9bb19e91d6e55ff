"""Reference SQL (DuckDB dialect) for the evaluation jobs over stored predictions."""

_COUNTS = """
WITH scored AS (
  SELECT DISTINCT * FROM holdout_predictions WHERE label IS NOT NULL AND prediction IS NOT NULL
),
counts AS (
  SELECT model,
         CAST(COUNT(*) FILTER (WHERE label = 1 AND prediction = 1) AS BIGINT) AS tp,
         CAST(COUNT(*) FILTER (WHERE label = 0 AND prediction = 1) AS BIGINT) AS fp,
         CAST(COUNT(*) FILTER (WHERE label = 1 AND prediction = 0) AS BIGINT) AS fn,
         CAST(COUNT(*) FILTER (WHERE label = 0 AND prediction = 0) AS BIGINT) AS tn,
         CAST(COUNT(*) AS BIGINT) AS n
  FROM scored GROUP BY model
)
"""

_METRICS = """
  CASE WHEN n = 0 THEN 0 ELSE (tp + tn) / n END AS accuracy,
  CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp / (tp + fn) + tn / (tn + fp)) / 2 END AS auc,
  CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
"""

CONFUSION_COUNTS_SQL = _COUNTS + "SELECT model, tp, fp, fn, tn FROM counts"
METRICS_BY_MODEL_SQL = _COUNTS + "SELECT model, n, " + _METRICS + " FROM counts"
CLASSIFICATION_METRICS_SQL = _COUNTS + "SELECT " + _METRICS + \
    " FROM counts WHERE model = 'Logistic Regression'"
ROC_POINTS_SQL = _COUNTS + """
SELECT model, 0 AS point, CAST(0 AS DOUBLE) AS fpr, CAST(0 AS DOUBLE) AS tpr FROM counts
UNION ALL
SELECT model, 1, CASE WHEN fp + tn > 0 THEN fp / (fp + tn) END,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END FROM counts
UNION ALL
SELECT model, 2, CASE WHEN fp + tn > 0 THEN 1.0 END, CASE WHEN tp + fn > 0 THEN 1.0 END FROM counts
"""
