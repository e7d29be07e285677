-- Rows per file hour of every log dataset.
-- Timestamps are returned as UTC wall-clock time.
WITH result AS (
  SELECT 'bid_requests' AS dataset, log_hour, count(*) AS rows FROM bid_requests GROUP BY ALL
  UNION ALL SELECT 'bid_feedback', log_hour, count(*) FROM bid_feedback GROUP BY ALL
  UNION ALL SELECT 'imp_clicks', log_hour, count(*) FROM imp_clicks GROUP BY ALL
  UNION ALL SELECT 'imp_conversions', log_hour, count(*) FROM imp_conversions GROUP BY ALL
  UNION ALL SELECT 'native_requests', log_hour, count(*) FROM native_requests GROUP BY ALL
  UNION ALL SELECT 'sparse_records', log_hour, count(*) FROM sparse_records GROUP BY ALL
)
SELECT "dataset", timezone('UTC', "log_hour") AS "log_hour", "rows"
FROM result
