-- Rows filed after their own event hour, per log, file hour and delay in whole hours.
-- Timestamps are returned as UTC wall-clock time.
WITH result AS (
  WITH e AS (
    SELECT 'bid_requests' AS t, log_hour, to_timestamp(floor(timestamp / 3600000000) * 3600) AS eh FROM bid_requests WHERE timestamp IS NOT NULL
    UNION ALL SELECT 'bid_feedback', log_hour, to_timestamp(floor(timestamp / 3600000000) * 3600) FROM bid_feedback WHERE timestamp IS NOT NULL
    UNION ALL SELECT 'native_requests', log_hour, to_timestamp(floor(timestamp / 3600) * 3600) FROM native_requests WHERE timestamp IS NOT NULL
    UNION ALL SELECT 'sparse_records', log_hour, to_timestamp(floor(timestamp / 3600) * 3600) FROM sparse_records WHERE timestamp IS NOT NULL
  )
  SELECT t AS table_name, log_hour, CAST(epoch(log_hour - eh) / 3600 AS INTEGER) AS delay_hours, count(*) AS rows
  FROM e WHERE log_hour > eh GROUP BY ALL
)
SELECT "table_name", timezone('UTC', "log_hour") AS "log_hour", "delay_hours", "rows"
FROM result
