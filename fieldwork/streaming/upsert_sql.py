"""Reference SQL (DuckDB) for the merged user-day table after all batches.

One row per (user_id, day): the delivery with the latest ingested_at (rows
tied on it are copies) and the number of deliveries of the key.
"""

USER_DAYS_UPSERT_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, day ORDER BY ingested_at DESC) AS rk,
         count(*) OVER (PARTITION BY user_id, day) AS arrivals
  FROM user_days
)
SELECT user_id, day, log_date, cluster_id, logged_ok, clicks, purchase, active, source, ingested_at, arrivals
FROM r WHERE rk = 1
"""
