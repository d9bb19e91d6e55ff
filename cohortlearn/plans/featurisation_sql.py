"""Reference SQL (DuckDB dialect) stating what the featurisation jobs return.

Each constant is a complete query over the raw tables registered as views
under their own names; tests compare the Spark jobs with them.
"""

# Common table expressions: typed events, typed deaths, index dates, the
# observation window and the encoded features.
_CHAIN = """
WITH ev AS (
  SELECT patient_id, event_id, event_description,
         CAST(try_strptime(event_date, '%Y-%m-%d') AS DATE) AS event_date,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
         recorded_at
  FROM patient_events
  WHERE regexp_full_match(event_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
    AND try_strptime(event_date, '%Y-%m-%d') IS NOT NULL
),
dead AS (
  SELECT patient_id, MIN(CAST(try_strptime(death_date, '%Y-%m-%d') AS DATE)) AS outcome_date
  FROM mortality_events
  WHERE regexp_full_match(death_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
    AND try_strptime(death_date, '%Y-%m-%d') IS NOT NULL
  GROUP BY patient_id
),
last_dates AS (
  SELECT patient_id, MAX(event_date) AS last_event_date FROM ev
  WHERE patient_id NOT IN (SELECT patient_id FROM dead)
  GROUP BY patient_id
),
idx AS (
  SELECT patient_id, CAST(outcome_date - INTERVAL 30 DAY AS DATE) AS index_date FROM dead
  UNION ALL
  SELECT patient_id, last_event_date FROM last_dates
),
observed AS (
  SELECT e.patient_id, e.event_id, e.value
  FROM ev e JOIN idx i USING (patient_id)
  WHERE e.event_date BETWEEN CAST(i.index_date - INTERVAL 2000 DAY AS DATE) AND i.index_date
),
fam AS (
  SELECT *, CASE WHEN contains(event_id, 'DIAG') OR contains(event_id, 'DRUG') THEN 'sum'
                 WHEN contains(event_id, 'LAB') THEN 'count' END AS family
  FROM observed WHERE value IS NOT NULL
),
sums AS (
  SELECT patient_id, event_id, SUM(value) AS value_sum FROM fam WHERE family = 'sum'
  GROUP BY patient_id, event_id
),
counts AS (
  SELECT patient_id, event_id, CAST(COUNT(*) AS BIGINT) AS n_values FROM fam WHERE family = 'count'
  GROUP BY patient_id, event_id
),
encoded AS (
  SELECT s.patient_id, m.idx AS feature_id, s.value_sum AS value
  FROM sums s JOIN event_feature_map m ON m.event_id = s.event_id
  UNION ALL
  SELECT c.patient_id, m.idx, CAST(c.n_values AS DOUBLE)
  FROM counts c JOIN event_feature_map m ON m.event_id = c.event_id
),
maxima AS (
  SELECT feature_id, MAX(value) AS max_value FROM encoded GROUP BY feature_id
),
scaled AS (
  SELECT e.patient_id, e.feature_id,
         CASE WHEN m.max_value = 0 THEN NULL ELSE e.value / m.max_value END AS feature_value
  FROM encoded e JOIN maxima m USING (feature_id)
),
labels AS (
  SELECT DISTINCT p.patient_id,
         CASE WHEN d.patient_id IS NULL THEN 0 ELSE 1 END AS label
  FROM patient_events p LEFT JOIN dead d USING (patient_id)
)
"""

TYPED_EVENTS_SQL = _CHAIN + "SELECT * FROM ev"
TYPED_OUTCOMES_SQL = """
SELECT patient_id, CAST(try_strptime(death_date, '%Y-%m-%d') AS DATE) AS death_date, label
FROM mortality_events
WHERE regexp_full_match(death_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
  AND try_strptime(death_date, '%Y-%m-%d') IS NOT NULL
"""
CHECKED_FEATURE_MAP_SQL = "SELECT CAST(idx AS INTEGER) AS idx, event_id FROM event_feature_map"
INDEX_DATES_SQL = _CHAIN + "SELECT * FROM idx"
LAST_EVENT_DATES_SQL = _CHAIN + "SELECT * FROM last_dates"
OBSERVED_EVENTS_SQL = _CHAIN + "SELECT * FROM observed"
EVENT_FAMILIES_SQL = """
SELECT event_id,
       CASE WHEN contains(event_id, 'DIAG') OR contains(event_id, 'DRUG') THEN 'sum'
            WHEN contains(event_id, 'LAB') THEN 'count' END AS family,
       CAST(COUNT(*) AS BIGINT) AS n_rows
FROM patient_events GROUP BY event_id
"""
OUTCOME_COHORT_EVENTS_SQL = _CHAIN + "SELECT * FROM ev WHERE patient_id IN (SELECT patient_id FROM dead)"
CENSORED_COHORT_EVENTS_SQL = _CHAIN + """
SELECT * FROM ev WHERE patient_id IS NULL OR patient_id NOT IN (SELECT patient_id FROM dead)
"""
CENSORED_PATIENT_IDS_SQL = _CHAIN + """
SELECT DISTINCT patient_id FROM patient_events WHERE patient_id NOT IN (SELECT patient_id FROM dead)
"""
EVENT_SUMS_SQL = _CHAIN + "SELECT * FROM sums"
EVENT_COUNTS_SQL = _CHAIN + "SELECT * FROM counts"
ENCODED_FEATURES_SQL = _CHAIN + "SELECT * FROM encoded"
FEATURE_MAXIMA_SQL = _CHAIN + "SELECT * FROM maxima"
PATIENT_FEATURES_SQL = _CHAIN + "SELECT * FROM scaled"
PATIENT_LABELS_SQL = _CHAIN + "SELECT * FROM labels"

# Feature rows exploded to one row per pair, with the pair's position.
FEATURE_ROW_PAIRS_SQL = _CHAIN + """
SELECT s.patient_id, l.label,
       CAST(ROW_NUMBER() OVER (PARTITION BY s.patient_id ORDER BY s.feature_id) - 1 AS INTEGER) AS pos,
       s.feature_id, s.feature_value
FROM scaled s JOIN labels l USING (patient_id)
WHERE s.feature_value IS NOT NULL
"""

EVENT_QUALITY_REPORT_SQL = _CHAIN + """
SELECT reason, CAST(COUNT(*) AS BIGINT) AS n_rows FROM (
  SELECT CASE
    WHEN NOT regexp_full_match(coalesce(p.event_date, ''), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         OR try_strptime(p.event_date, '%Y-%m-%d') IS NULL THEN 'invalid_date'
    WHEN CAST(try_strptime(p.event_date, '%Y-%m-%d') AS DATE)
         < CAST(i.index_date - INTERVAL 2000 DAY AS DATE) THEN 'too_early'
    WHEN CAST(try_strptime(p.event_date, '%Y-%m-%d') AS DATE) > i.index_date THEN 'too_late'
    WHEN p.value IS NULL OR isnan(p.value) THEN 'missing_value'
    WHEN NOT (contains(p.event_id, 'DIAG') OR contains(p.event_id, 'DRUG')
              OR contains(p.event_id, 'LAB')) THEN 'no_family'
    WHEN m.idx IS NULL THEN 'unmapped'
    ELSE 'used' END AS reason
  FROM patient_events p
  LEFT JOIN idx i USING (patient_id)
  LEFT JOIN event_feature_map m ON m.event_id = p.event_id
) GROUP BY reason
"""

# Earliest valid death day per patient: the keyed outcome table after merging.
OUTCOME_UPSERT_SQL = _CHAIN + "SELECT patient_id, outcome_date FROM dead"

# Distinct typed events: the typed event table a stream ingest ends with.
DISTINCT_TYPED_EVENTS_SQL = _CHAIN + "SELECT DISTINCT * FROM ev"
