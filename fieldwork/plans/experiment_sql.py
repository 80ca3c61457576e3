"""Reference SQL (DuckDB) for the experiment queries, over the raw tables.

Each constant is a complete statement; ``ANALYSIS_CTE`` is the shared unit
table, spelled out once and prefixed to the statements that start from it.
"""

ANALYSIS_CTE = """
units AS (
  SELECT a.user_id, min(a.treat) AS treat, min(a.block) AS block, max(a.received) AS received,
         lower(trim(any_value(u.platform))) AS platform, any_value(u.cluster_id) AS cluster_id,
         any_value(u.baseline_activity) AS baseline_activity, any_value(u.pre_metric) AS pre_metric,
         any_value(u.signup_cohort) AS signup_cohort
  FROM assignments a JOIN exp_users u ON a.user_id = u.user_id
  GROUP BY a.user_id
),
latest AS (
  SELECT user_id, day,
         arg_max({'logged_ok': logged_ok, 'clicks': clicks, 'purchase': purchase, 'active': active,
                  'cluster_id': cluster_id}, ingested_at) AS r
  FROM user_days WHERE day BETWEEN 1 AND 14
  GROUP BY user_id, day
),
daily AS (
  SELECT user_id, day, r.cluster_id AS cluster_id,
         CASE WHEN r.logged_ok = 1 THEN r.clicks END AS clicks,
         CASE WHEN r.logged_ok = 1 THEN r.purchase END AS purchase,
         CASE WHEN r.logged_ok = 1 THEN r.active END AS active
  FROM latest
),
per_unit AS (
  SELECT user_id,
         sum(CASE WHEN active IS NOT NULL THEN clicks END) AS post_clicks,
         sum(CASE WHEN active IS NOT NULL THEN purchase END) AS post_purchases,
         count(active) AS days_observed,
         sum(active) AS days_active
  FROM daily GROUP BY user_id
),
analysis AS (
  SELECT u.user_id, u.treat, u.block, u.platform, u.cluster_id, u.baseline_activity, u.pre_metric,
         coalesce(p.post_clicks, 0)::BIGINT AS post_clicks,
         coalesce(p.post_purchases, 0)::BIGINT AS post_purchases,
         coalesce(p.days_observed, 0)::BIGINT AS days_observed,
         (14 - coalesce(p.days_observed, 0)) / 14.0 AS missing_share,
         CASE WHEN coalesce(p.post_purchases, 0) > 0 THEN 1 ELSE 0 END AS converted,
         coalesce(p.days_active, 0)::BIGINT AS days_active,
         CASE WHEN coalesce(p.days_active, 0) >= 1 THEN 1 ELSE 0 END AS retained_any,
         u.signup_cohort, u.received
  FROM units u LEFT JOIN per_unit p ON u.user_id = p.user_id
)
"""

ANALYSIS_TABLE_SQL = f"""
WITH {ANALYSIS_CTE}
SELECT user_id, treat, block, platform, cluster_id, baseline_activity, pre_metric, post_clicks,
       post_purchases, days_observed, missing_share, converted, days_active, retained_any
FROM analysis
"""

DIFF_IN_MEANS_SQL = f"""
WITH {ANALYSIS_CTE},
long AS (
  SELECT 'post_clicks' AS outcome, treat, post_clicks::DOUBLE AS y FROM analysis UNION ALL
  SELECT 'post_purchases', treat, post_purchases::DOUBLE FROM analysis UNION ALL
  SELECT 'converted', treat, converted::DOUBLE FROM analysis UNION ALL
  SELECT 'days_active', treat, days_active::DOUBLE FROM analysis UNION ALL
  SELECT 'retained_any', treat, retained_any::DOUBLE FROM analysis
)
SELECT outcome,
       count(*) FILTER (WHERE treat = 1) AS n_treat,
       count(*) FILTER (WHERE treat = 0) AS n_control,
       avg(y) FILTER (WHERE treat = 1) AS mean_treat,
       avg(y) FILTER (WHERE treat = 0) AS mean_control,
       avg(y) FILTER (WHERE treat = 1) - avg(y) FILTER (WHERE treat = 0) AS ate
FROM long GROUP BY outcome
"""

BALANCE_MEANS_SQL = f"""
WITH {ANALYSIS_CTE}
SELECT treat, count(*) AS n, avg(baseline_activity) AS mean_baseline_activity,
       avg(pre_metric) AS mean_pre_metric,
       avg(CASE WHEN platform = 'ios' THEN 1.0 ELSE 0.0 END) FILTER (WHERE platform IS NOT NULL) AS share_ios
FROM units GROUP BY treat
"""

BALANCE_SMD_SQL = f"""
WITH {ANALYSIS_CTE},
long AS (
  SELECT 'baseline_activity' AS variable, treat, baseline_activity AS v FROM units UNION ALL
  SELECT 'pre_metric', treat, pre_metric FROM units
),
s AS (
  SELECT variable,
         avg(v) FILTER (WHERE treat = 1) AS mt, avg(v) FILTER (WHERE treat = 0) AS mc,
         var_samp(v) FILTER (WHERE treat = 1) AS vt, var_samp(v) FILTER (WHERE treat = 0) AS vc
  FROM long GROUP BY variable
)
SELECT variable, CASE WHEN sqrt((vc + vt) / 2) > 0 THEN (mt - mc) / sqrt((vc + vt) / 2) END AS smd FROM s
"""

DAILY_ARM_METRICS_SQL = f"""
WITH {ANALYSIS_CTE},
panel AS (
  SELECT u.user_id, u.treat, g.day, d.clicks, d.purchase, d.active
  FROM units u CROSS JOIN (SELECT range::INTEGER AS day FROM range(1, 15)) g
  LEFT JOIN daily d ON d.user_id = u.user_id AND d.day = g.day
)
SELECT DATE '2026-04-16' + (day - 1) AS log_date, day, treat,
       avg(purchase) AS purchase_rate, avg(clicks) AS mean_clicks,
       avg(CASE WHEN active IS NULL THEN 1.0 ELSE 0.0 END) AS missing_share
FROM panel GROUP BY day, treat
"""

ATTRITION_CHECK_SQL = f"""
WITH {ANALYSIS_CTE},
rows AS (SELECT platform, treat, missing_share FROM analysis
         UNION ALL SELECT 'all', treat, missing_share FROM analysis)
SELECT platform, count(*) AS n_units,
       avg(missing_share) FILTER (WHERE treat = 1) AS mean_missing_treat,
       avg(missing_share) FILTER (WHERE treat = 0) AS mean_missing_control,
       avg(missing_share) FILTER (WHERE treat = 1) - avg(missing_share) FILTER (WHERE treat = 0) AS diff
FROM rows GROUP BY platform
"""

HTE_SUBGROUPS_SQL = f"""
WITH {ANALYSIS_CTE},
rows AS (SELECT 'platform' AS dimension, platform AS level, treat, converted::DOUBLE AS y FROM analysis
         UNION ALL SELECT 'signup_cohort', signup_cohort, treat, converted FROM analysis)
SELECT dimension, level,
       count(*) FILTER (WHERE treat = 1) AS n_treat, count(*) FILTER (WHERE treat = 0) AS n_control,
       avg(y) FILTER (WHERE treat = 1) - avg(y) FILTER (WHERE treat = 0) AS ate,
       sqrt(var_samp(y) FILTER (WHERE treat = 1) / count(*) FILTER (WHERE treat = 1)
          + var_samp(y) FILTER (WHERE treat = 0) / count(*) FILTER (WHERE treat = 0)) AS se
FROM rows WHERE level IS NOT NULL GROUP BY dimension, level
"""

MDE_SQL = f"""
WITH {ANALYSIS_CTE},
long AS (
  SELECT 'post_clicks' AS outcome, treat, post_clicks::DOUBLE AS y FROM analysis UNION ALL
  SELECT 'converted', treat, converted::DOUBLE FROM analysis UNION ALL
  SELECT 'retained_any', treat, retained_any::DOUBLE FROM analysis
),
s AS (
  SELECT outcome, count(*) FILTER (WHERE treat = 1) AS n_treat, count(*) FILTER (WHERE treat = 0) AS n_control,
         stddev_samp(y) AS sd, avg(y) FILTER (WHERE treat = 0) AS mc
  FROM long GROUP BY outcome
)
SELECT outcome, n_treat, n_control, sd,
       (1.959963984540054 + 0.8416212335729143) * sd * sqrt(1.0 / n_treat + 1.0 / n_control) AS mde,
       CASE WHEN mc <> 0 THEN (1.959963984540054 + 0.8416212335729143) * sd
            * sqrt(1.0 / n_treat + 1.0 / n_control) / mc END AS relative_mde
FROM s
"""

ATE_BLOCKED_SQL = f"""
WITH {ANALYSIS_CTE},
b AS (
  SELECT block, count(*) AS n_units,
         avg(converted) FILTER (WHERE treat = 1) - avg(converted) FILTER (WHERE treat = 0) AS ate
  FROM analysis WHERE block IS NOT NULL GROUP BY block
  HAVING count(*) FILTER (WHERE treat = 1) > 0 AND count(*) FILTER (WHERE treat = 0) > 0
),
w AS (SELECT block, n_units, ate, n_units / sum(n_units) OVER () AS weight FROM b)
SELECT block, n_units, ate, weight FROM w
UNION ALL SELECT NULL, sum(n_units), sum(weight * ate), 1.0 FROM w
"""

CLUSTER_EXPOSURE_SQL = f"""
WITH {ANALYSIS_CTE},
c AS (SELECT cluster_id, count(*) AS cluster_size, sum(treat) AS treated FROM units GROUP BY cluster_id)
SELECT u.user_id, u.cluster_id, u.treat, c.cluster_size, c.treated / c.cluster_size AS cluster_share,
       CASE WHEN c.cluster_size > 1 THEN (c.treated - u.treat) / (c.cluster_size - 1) END AS peer_share
FROM units u JOIN c ON u.cluster_id = c.cluster_id
"""

FIRST_STAGE_SQL = """
WITH d AS (SELECT DISTINCT user_id, treat, received FROM assignments WHERE received IS NOT NULL)
SELECT avg(received) FILTER (WHERE treat = 1) AS received_treat,
       avg(received) FILTER (WHERE treat = 0) AS received_control,
       avg(received) FILTER (WHERE treat = 1) - avg(received) FILTER (WHERE treat = 0) AS first_stage,
       count(*) FILTER (WHERE treat = 0 AND received = 1) AS n_contaminated
FROM d
"""

ASSIGN_RECEIPT_SQL = """
WITH u AS (SELECT user_id, min(treat) AS treat FROM assignments GROUP BY user_id)
SELECT user_id, treat,
       CASE WHEN treat = 1 AND ('0x' || substr(md5(user_id::VARCHAR || ':receipt-v1'), 1, 8))::BIGINT
                 / 4294967296.0 < 0.8 THEN 1 ELSE 0 END AS received
FROM u
"""

BLOCK_QUANTILE_SQL = """
WITH kept AS (SELECT user_id, baseline_activity FROM exp_users WHERE baseline_activity IS NOT NULL),
edges AS (SELECT unnest(quantile_cont(baseline_activity, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])) AS e
          FROM kept)
SELECT k.user_id, k.baseline_activity, (1 + count(e.e) FILTER (WHERE e.e < k.baseline_activity))::INTEGER AS block
FROM kept k CROSS JOIN edges e GROUP BY k.user_id, k.baseline_activity
"""

BLOCK_NTILE_SQL = """
SELECT user_id, ntile(10) OVER (ORDER BY baseline_activity, user_id) AS block
FROM exp_users WHERE baseline_activity IS NOT NULL
"""

USER_DAY_PANEL_SQL = f"""
WITH {ANALYSIS_CTE}
SELECT u.user_id, u.treat, g.day, DATE '2026-04-16' + (g.day - 1) AS log_date,
       isodow(DATE '2026-04-16' + (g.day - 1)) AS dow,
       CASE WHEN isodow(DATE '2026-04-16' + (g.day - 1)) IN (6, 7) THEN 1 ELSE 0 END AS weekend,
       d.clicks, d.purchase, d.active
FROM units u CROSS JOIN (SELECT range::INTEGER AS day FROM range(1, 15)) g
LEFT JOIN daily d ON d.user_id = u.user_id AND d.day = g.day
"""

CALENDAR_FIELDS_SQL = """
SELECT user_id, day, DATE '2026-04-16' + (day - 1) AS calc_date,
       isodow(DATE '2026-04-16' + (day - 1)) AS dow,
       isodow(DATE '2026-04-16' + (day - 1)) IN (6, 7) AS weekend,
       (DATE '2026-04-16' + (day - 1)) = log_date AS date_matches
FROM user_days
"""

MASK_UNLOGGED_SQL = """
SELECT user_id, day, logged_ok,
       CASE WHEN logged_ok = 1 THEN clicks END AS clicks,
       CASE WHEN logged_ok = 1 THEN purchase END AS purchase,
       CASE WHEN logged_ok = 1 THEN active END AS active
FROM user_days
"""

LATE_ARRIVALS_SQL = """
WITH d AS (
  SELECT log_date,
         (epoch_us(ingested_at) - epoch_us((log_date + 1)::TIMESTAMPTZ)) / 3.6e9 AS delay_h
  FROM user_days
)
SELECT log_date, count(*) AS n_rows, count(*) FILTER (WHERE delay_h > 24) AS n_late,
       count(*) FILTER (WHERE delay_h > 24) / count(*) AS share_late,
       max(delay_h) AS max_delay_hours, quantile_cont(delay_h, 0.99) AS p99_delay_hours
FROM d GROUP BY log_date
"""

CLUSTER_DAILY_ACTIVITY_SQL = f"""
WITH {ANALYSIS_CTE}
SELECT cluster_id, day, count(*) AS n_rows, count(*) FILTER (WHERE active = 1) AS n_active,
       coalesce(sum(clicks), 0)::BIGINT AS clicks, count(DISTINCT user_id) AS n_users
FROM daily GROUP BY cluster_id, day
"""

SEMI_ANTI_SPLIT_SQL = """
SELECT u.user_id,
       CASE WHEN EXISTS (SELECT 1 FROM user_days d WHERE d.user_id = u.user_id AND d.day BETWEEN 1 AND 14
                         AND d.active = 1) THEN 1 ELSE 0 END AS has_activity
FROM exp_users u
"""

JOIN_MANY_TO_ONE_SQL = """
WITH r AS (SELECT DISTINCT user_id, treat, block FROM assignments)
SELECT d.user_id, d.day, d.clicks, d.ingested_at, r.treat, r.block
FROM user_days d LEFT JOIN r ON d.user_id = r.user_id
"""

COMPLETE_CASES_SQL = f"""
WITH {ANALYSIS_CTE}
SELECT user_id, converted, treat, baseline_activity, pre_metric, block, cluster_id FROM analysis
WHERE converted IS NOT NULL AND treat IS NOT NULL AND block IS NOT NULL AND cluster_id IS NOT NULL
  AND baseline_activity IS NOT NULL AND pre_metric IS NOT NULL
  AND isfinite(baseline_activity) AND isfinite(pre_metric)
"""

ONE_HOT_SQL = """
SELECT user_id,
       CASE WHEN platform IS NULL THEN NULL WHEN lower(trim(platform)) = 'ios' THEN 1 ELSE 0 END AS is_ios,
       CASE WHEN platform IS NULL THEN NULL WHEN lower(trim(platform)) = 'web' THEN 1 ELSE 0 END AS is_web
FROM exp_users
"""

UNION_TAGGED_SQL = """
SELECT user_id, treat, block, 'treated' AS source FROM assignments WHERE treat = 1
UNION ALL
SELECT user_id, treat, block, 'control' AS source FROM assignments WHERE treat = 0
"""

DESCRIBE_SQL = """
WITH long AS (
  SELECT 'cluster_id' AS "column", cluster_id::DOUBLE AS v FROM exp_users UNION ALL
  SELECT 'baseline_activity', baseline_activity FROM exp_users UNION ALL
  SELECT 'pre_metric', pre_metric FROM exp_users
)
SELECT "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75,
       max(v) AS max
FROM long GROUP BY "column"
"""

VALUE_COUNTS_SQL = """
WITH c AS (SELECT platform, count(*) AS count FROM exp_users GROUP BY platform)
SELECT platform, count, count / sum(count) OVER () AS share,
       row_number() OVER (ORDER BY count DESC, platform ASC NULLS LAST) AS rank
FROM c
"""

ASSERT_CONTRACT_SQL = """
SELECT rule, violations, violations > 0 AS failed FROM (
SELECT 'control_received' AS rule,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM assignments) WHERE treat = 0 AND received = 1) AS violations
UNION ALL SELECT 'assignment_conflict',
       (SELECT count(*) FROM (SELECT user_id FROM (SELECT DISTINCT * FROM assignments)
                              GROUP BY user_id HAVING count(*) > 1))
UNION ALL SELECT 'orphan_log',
       (SELECT count(*) FROM user_days d WHERE NOT EXISTS (SELECT 1 FROM assignments a WHERE a.user_id = d.user_id))
UNION ALL SELECT 'day_out_of_window', (SELECT count(*) FROM user_days WHERE day NOT BETWEEN 1 AND 14)
UNION ALL SELECT 'outcome_when_unlogged',
       (SELECT count(*) FROM user_days WHERE logged_ok = 0
          AND (clicks IS NOT NULL OR purchase IS NOT NULL OR active IS NOT NULL))
)
"""

HISTOGRAM_BINS_SQL = f"""
WITH {ANALYSIS_CTE},
r AS (SELECT min(post_clicks)::DOUBLE AS lo, max(post_clicks)::DOUBLE AS hi FROM analysis),
w AS (SELECT lo, CASE WHEN hi > lo THEN (hi - lo) / 60 ELSE 1.0 END AS w FROM r),
b AS (
  SELECT a.treat, least(greatest(floor((a.post_clicks - w.lo) / w.w)::INTEGER + 1, 1), 60) AS bin
  FROM analysis a CROSS JOIN w
),
c AS (SELECT treat, bin, count(*) AS count FROM b GROUP BY treat, bin),
arms AS (SELECT treat, count(*) AS n FROM analysis GROUP BY treat),
grid AS (SELECT arms.treat, arms.n, g.range::INTEGER AS bin FROM arms CROSS JOIN range(1, 61) g)
SELECT grid.treat, grid.bin, w.lo + (grid.bin - 1) * w.w AS bin_low, w.lo + grid.bin * w.w AS bin_high,
       coalesce(c.count, 0) AS count, coalesce(c.count, 0) / (grid.n * w.w) AS density
FROM grid CROSS JOIN w LEFT JOIN c ON c.treat = grid.treat AND c.bin = grid.bin
"""

EVENTS_AFTER_ASSIGNMENT_SQL = """
WITH s AS (SELECT user_id, min(ts) AS assigned_at FROM events WHERE event_type = 'signup' GROUP BY user_id)
SELECT s.user_id, s.assigned_at,
       count(e.ts) AS n_events_window,
       min(e.ts) FILTER (WHERE e.event_type <> 'signup') AS first_other_ts
FROM s LEFT JOIN events e
  ON e.user_id = s.user_id AND e.ts >= s.assigned_at AND e.ts < s.assigned_at + INTERVAL 14 DAY
GROUP BY s.user_id, s.assigned_at
"""

JSON_PROPS_SQL = """
SELECT event_id,
       CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT'
                 AND json_type(props, '$.k') IN ('BIGINT', 'UBIGINT')
            THEN json_extract(props, '$.k')::BIGINT ELSE 0 END AS k
FROM events
"""

BH_ADJUST_SQL = """
WITH p AS (SELECT l_suppkey, avg(CASE WHEN l_discount > 0.05 THEN 1.0 ELSE 0.0 END) AS p
           FROM lineitem GROUP BY l_suppkey),
r AS (SELECT l_suppkey, p, row_number() OVER (ORDER BY p, l_suppkey) AS rank, count(*) OVER () AS m FROM p),
a AS (SELECT l_suppkey, p, rank,
             min(p * m / rank) OVER (ORDER BY p, l_suppkey ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS adj
      FROM r)
SELECT l_suppkey, p, rank, least(1.0, adj) AS bh_p, least(1.0, adj) <= 0.05 AS reject FROM a
"""

USER_OUTCOMES_SQL = f"""
SELECT user_id, treat, block, platform, cluster_id, post_clicks, post_purchases, days_observed, missing_share,
       converted
FROM ({ANALYSIS_TABLE_SQL})
"""

RETENTION_SQL = f"""
SELECT user_id, treat, days_active, retained_any FROM ({ANALYSIS_TABLE_SQL})
"""
