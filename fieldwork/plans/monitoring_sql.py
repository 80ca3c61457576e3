"""Reference SQL (DuckDB) for the monitoring and cluster queries, over the raw tables."""

from fieldwork.plans.experiment_sql import ANALYSIS_CTE

# each day is computed from scratch over all days up to it
CUMULATIVE_EFFECTS_SQL = f"""
WITH {ANALYSIS_CTE},
days AS (SELECT unnest(range(1, 15)) AS day),
upto AS (
  SELECT d.day, u.user_id, u.treat, coalesce(sum(x.clicks), 0)::DOUBLE AS post_clicks,
         (coalesce(sum(x.purchase), 0) > 0)::INT::DOUBLE AS converted
  FROM units u CROSS JOIN days d
  LEFT JOIN daily x ON x.user_id = u.user_id AND x.day <= d.day AND x.active IS NOT NULL
  GROUP BY ALL
),
long AS (
  SELECT day, treat, 'post_clicks' AS outcome, post_clicks AS y FROM upto
  UNION ALL SELECT day, treat, 'converted', converted FROM upto
),
sides AS (
  SELECT outcome, day, count(*) FILTER (treat = 1) AS n_treat, count(*) FILTER (treat = 0) AS n_control,
         avg(y) FILTER (treat = 1) - avg(y) FILTER (treat = 0) AS effect,
         sqrt(var_samp(y) FILTER (treat = 1) / count(*) FILTER (treat = 1)
              + var_samp(y) FILTER (treat = 0) / count(*) FILTER (treat = 0)) AS std_error
  FROM long GROUP BY outcome, day
)
SELECT *, effect - 1.959964 * std_error AS ci_low, effect + 1.959964 * std_error AS ci_high FROM sides
"""

LOGGING_DRIFT_SQL = """
WITH latest AS (
  SELECT unnest(arg_max({'source': source, 'log_date': log_date, 'logged_ok': logged_ok, 'clicks': clicks}, ingested_at))
  FROM user_days GROUP BY user_id, day
),
dates AS (
  SELECT source, log_date, count(*) AS n_rows, avg((logged_ok = 0)::INT) AS failed_share, avg(clicks) AS mean_clicks,
         count(clicks) AS n, var_samp(clicks) AS v
  FROM latest GROUP BY source, log_date
),
compared AS (
  SELECT d.*, avg(e.clicks) AS mean0, count(e.clicks) AS n0, var_samp(e.clicks) AS v0
  FROM dates d LEFT JOIN latest e ON e.source = d.source AND e.log_date < d.log_date
  GROUP BY ALL
)
SELECT source, log_date, n_rows, failed_share, mean_clicks, mean_clicks - mean0 AS click_change,
       CASE WHEN n > 1 AND n0 > 1 AND v / n + v0 / n0 > 0 THEN (mean_clicks - mean0) / sqrt(v / n + v0 / n0) END AS z
FROM compared
"""

CLUSTER_POWER_SQL = f"""
WITH {ANALYSIS_CTE},
long AS (
  SELECT cluster_id, unnest(['post_clicks', 'converted', 'retained_any']) AS outcome,
         unnest([post_clicks, converted, retained_any])::DOUBLE AS y FROM analysis
),
centred AS (
  SELECT *, avg(y) OVER (PARTITION BY outcome, cluster_id) AS own, avg(y) OVER (PARTITION BY outcome) AS whole,
         count(*) OVER (PARTITION BY outcome, cluster_id) AS n_own
  FROM long
),
parts AS (
  SELECT outcome, count(*) AS n_units, count(DISTINCT cluster_id) AS n_clusters, sum((own - whole) ^ 2) AS ssb,
         sum((y - own) ^ 2) AS ssw, avg(n_own) AS mean_size, stddev_samp(y) AS sd
  FROM centred GROUP BY outcome
),
squares AS (
  SELECT *, ssb / (n_clusters - 1) AS msb, ssw / (n_units - n_clusters) AS msw,
         (n_units - mean_size) / (n_clusters - 1) AS n0
  FROM parts
),
rated AS (
  SELECT *, greatest(0, (msb - msw) / (msb + (n0 - 1) * msw)) AS icc, 2.801585 * sd * sqrt(4 / n_units) AS mde_user FROM squares
)
SELECT outcome, n_units, n_clusters, icc, 1 + (mean_size - 1) * icc AS design_effect, mde_user,
       mde_user * sqrt(1 + (mean_size - 1) * icc) AS mde_cluster
FROM rated
"""

POOLED_CLUSTER_EFFECTS_SQL = f"""
WITH {ANALYSIS_CTE},
spread AS (
  SELECT var_samp(post_clicks) FILTER (treat = 1) AS s1, var_samp(post_clicks) FILTER (treat = 0) AS s0 FROM analysis
),
sides AS (
  SELECT cluster_id, count(*) FILTER (treat = 1) AS n_treat, count(*) FILTER (treat = 0) AS n_control,
         avg(post_clicks) FILTER (treat = 1) - avg(post_clicks) FILTER (treat = 0) AS effect
  FROM analysis GROUP BY cluster_id
),
own AS (SELECT *, CASE WHEN effect IS NOT NULL THEN s1 / n_treat + s0 / n_control END AS v FROM sides, spread),
centre AS (SELECT sum(effect / v) / sum(1 / v) AS m, sum(1 / v) AS w, sum(1 / v ^ 2) AS w2, count(effect) AS k FROM own),
between_ AS (
  SELECT CASE WHEN any_value(k) = 1 THEN 0 ELSE
           greatest(0, (sum((effect - m) ^ 2 / v) - (any_value(k) - 1)) / (any_value(w) - any_value(w2) / any_value(w))) END AS t
  FROM own, centre
),
overall AS (SELECT any_value(t) AS t, sum(effect / (v + t)) / sum(1 / (v + t)) AS overall_effect FROM own, between_)
SELECT cluster_id, n_treat, n_control, effect, sqrt(v) AS std_error, overall_effect,
       coalesce((t * effect + v * overall_effect) / (t + v), overall_effect) AS pooled_effect
FROM own, overall
"""

EXPOSURE_EFFECTS_SQL = f"""
WITH {ANALYSIS_CTE},
peers AS (
  SELECT *, count(*) OVER c - 1 AS p, sum(treat) OVER c - treat AS treated FROM analysis WINDOW c AS (PARTITION BY cluster_id)
),
rated AS (
  SELECT *, 2 * treated >= p AS high,
         CASE WHEN p % 2 = 1 THEN 0.5 ELSE 0.5 + exp(lgamma(p + 1) - 2 * lgamma(p / 2 + 1) - p * ln(2)) / 2 END AS chance
  FROM peers WHERE p > 0
),
long AS (
  SELECT cluster_id, treat, high, 2 / CASE WHEN high THEN chance ELSE 1 - chance END AS w,
         unnest(['converted', 'post_clicks', 'retained_any']) AS outcome, unnest([converted, post_clicks, retained_any]) AS y
  FROM rated
),
effects AS (SELECT unnest(['direct', 'spillover', 'total']) AS effect, unnest([1, 0, 1]) AS t, unnest([false, true, true]) AS h),
parts AS (
  SELECT outcome, effect, cluster_id, count(*) AS n,
         coalesce(sum(w * y) FILTER (treat = t AND high = h), 0) AS a, coalesce(sum(w) FILTER (treat = t AND high = h), 0) AS wa,
         coalesce(sum(w * y) FILTER (treat = 0 AND NOT high), 0) AS b, coalesce(sum(w) FILTER (treat = 0 AND NOT high), 0) AS wb
  FROM long, effects GROUP BY ALL
)
SELECT outcome, effect, sum(a - b) / sum(n) AS estimate,
       CASE WHEN count(*) > 1 THEN sqrt(count(*) * var_samp(a - b)) / sum(n) END AS std_error,
       sum(a) / nullif(sum(wa), 0) - sum(b) / nullif(sum(wb), 0) AS ratio_estimate
FROM parts GROUP BY outcome, effect
"""
