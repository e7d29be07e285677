-- Feedback rows and distinct request ids for file hours 09:00, 10:00 and 11:00 of 2025-03-04.
-- Timestamps are returned as UTC wall-clock time.
WITH result AS (
  SELECT log_hour, count(*) AS rows, count(DISTINCT bid_response_feedback.request_id) AS distinct_requests
  FROM bid_feedback
  WHERE log_hour IN (TIMESTAMPTZ '2025-03-04 09:00:00+00', TIMESTAMPTZ '2025-03-04 10:00:00+00',
                     TIMESTAMPTZ '2025-03-04 11:00:00+00')
  GROUP BY 1
)
SELECT timezone('UTC', "log_hour") AS "log_hour", "rows", "distinct_requests"
FROM result
