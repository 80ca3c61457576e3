"""Reference SQL (DuckDB) for the final state of the attrition monitor.

Per day 1..14 and arm: units in the arm, units logged that day (logged_ok = 1
and active present, each (user, day) once) and the missing share.
"""

ATTRITION_MONITOR_SQL = """
WITH units AS (SELECT user_id, min(treat) AS treat FROM assignments GROUP BY user_id),
sizes AS (SELECT treat, count(*) AS n_units FROM units GROUP BY treat),
grid AS (SELECT d.range AS day, s.treat, s.n_units FROM range(1, 15) d CROSS JOIN sizes s),
logged AS (
  SELECT DISTINCT user_id, day FROM user_days
  WHERE day BETWEEN 1 AND 14 AND logged_ok = 1 AND active IS NOT NULL
),
counts AS (
  SELECT l.day, n.treat, count(*) AS n_logged FROM logged l JOIN units n ON n.user_id = l.user_id GROUP BY 1, 2
)
SELECT g.day::INTEGER AS day, g.treat, g.n_units, coalesce(c.n_logged, 0) AS n_logged,
       1 - coalesce(c.n_logged, 0) / g.n_units AS missing_share
FROM grid g LEFT JOIN counts c ON c.day = g.day AND c.treat = g.treat
"""
