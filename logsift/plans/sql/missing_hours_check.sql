-- Whole hours without rows between each dataset's first and last file hour.
-- Timestamps are returned as UTC wall-clock time.
WITH result AS (
  WITH h AS (
    SELECT 'bid_requests' AS t, log_hour FROM bid_requests
    UNION ALL SELECT 'bid_feedback', log_hour FROM bid_feedback
    UNION ALL SELECT 'imp_clicks', log_hour FROM imp_clicks
    UNION ALL SELECT 'imp_conversions', log_hour FROM imp_conversions
    UNION ALL SELECT 'native_requests', log_hour FROM native_requests
    UNION ALL SELECT 'sparse_records', log_hour FROM sparse_records
  ), span AS (SELECT t, min(log_hour) AS lo, max(log_hour) AS hi FROM h GROUP BY t),
  every AS (SELECT t, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS log_hour FROM span)
  SELECT t AS table_name, log_hour FROM every
  WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.t = every.t AND h.log_hour = every.log_hour)
)
SELECT "table_name", timezone('UTC', "log_hour") AS "log_hour"
FROM result
