"""Reference SQL (DuckDB dialect) for the experience-log jobs that SQL can state."""

_TRANSITIONS = """
WITH obs AS (
  SELECT DISTINCT ON (episode_id, seq) * FROM agent_observations ORDER BY episode_id, seq
),
paired AS (
  SELECT a.agent_id, a.episode_id, a.seq, a.state, a.action, b.reward, b.state AS next_state,
         b.observed_at AS arrived_at
  FROM obs a JOIN obs b ON b.episode_id = a.episode_id AND b.seq = a.seq + 1
  WHERE a.state BETWEEN 0 AND 99 AND b.state BETWEEN 0 AND 99
    AND a.action BETWEEN 0 AND 3 AND b.reward IS NOT NULL
),
ranked AS (
  SELECT *,
         ROW_NUMBER() OVER (PARTITION BY agent_id, state, action ORDER BY episode_id, seq) AS k,
         COUNT(*) OVER (PARTITION BY agent_id, state, action) AS total,
         ROW_NUMBER() OVER (PARTITION BY state, action
                            ORDER BY arrived_at, agent_id, episode_id, seq) AS pk,
         COUNT(*) OVER (PARTITION BY state, action) AS ptotal
  FROM paired
),
probs AS (
  SELECT agent_id, state, action, next_state, CAST(COUNT(*) AS BIGINT) AS n,
         (COUNT(*) + 1e-9) / (MAX(total) + 100 * 1e-9) AS p,
         (COUNT(*) + 1e-9) / (MAX(k) + 100 * 1e-9) AS p_last_seen
  FROM ranked GROUP BY agent_id, state, action, next_state
),
pooled_probs AS (
  SELECT state, action, next_state, CAST(COUNT(*) AS BIGINT) AS n,
         (COUNT(*) + 1e-9) / (MAX(ptotal) + 100 * 1e-9) AS p,
         (COUNT(*) + 1e-9) / (MAX(pk) + 100 * 1e-9) AS p_last_seen
  FROM ranked GROUP BY state, action, next_state
)
"""

EXPERIENCE_VALIDATED_SQL = """
SELECT agent_id, episode_id, seq, observed_at, state, reward, action
FROM (SELECT DISTINCT ON (episode_id, seq) * FROM agent_observations ORDER BY episode_id, seq)
WHERE state BETWEEN 0 AND 99 AND action BETWEEN 0 AND 3 AND (reward IS NOT NULL OR seq = 0)
"""
RL_TRANSITIONS_SQL = _TRANSITIONS + """
SELECT agent_id, episode_id, seq, state, action, reward, next_state FROM paired
"""
RL_TRANSITION_COUNTS_SQL = _TRANSITIONS + """
SELECT agent_id, state, action, next_state, CAST(COUNT(*) AS BIGINT) AS n
FROM paired GROUP BY ALL
"""
RL_TRANSITION_PROBS_SQL = _TRANSITIONS + "SELECT * FROM probs"
RL_REWARD_MODEL_SQL = _TRANSITIONS + """
SELECT agent_id, state, action, CAST(COUNT(*) AS BIGINT) AS n,
       SUM(0.2 * pow(0.8, total - k) * reward) AS r_model
FROM ranked GROUP BY agent_id, state, action
"""
RL_SUCCESSORS_SQL = _TRANSITIONS + """
SELECT agent_id, state, action,
       CAST(arg_max(next_state, (p_last_seen, -next_state)) AS INTEGER) AS successor,
       CAST(arg_max(next_state, (p, -next_state)) AS INTEGER) AS successor_normalised
FROM probs GROUP BY agent_id, state, action
"""
RL_POOLED_TRANSITION_COUNTS_SQL = _TRANSITIONS + """
SELECT state, action, next_state, CAST(COUNT(*) AS BIGINT) AS n,
       CAST(COUNT(DISTINCT agent_id) AS BIGINT) AS n_agents
FROM paired GROUP BY ALL
"""
RL_POOLED_TRANSITION_PROBS_SQL = _TRANSITIONS + "SELECT * FROM pooled_probs"
RL_POOLED_REWARD_MODEL_SQL = _TRANSITIONS + """
SELECT state, action, CAST(COUNT(*) AS BIGINT) AS n,
       SUM(0.2 * pow(0.8, ptotal - pk) * reward) AS r_model
FROM ranked GROUP BY state, action
"""
