-- Feedback rows per file hour: all, with NULL request id, with an id unknown to the request log.
-- Timestamps are returned as UTC wall-clock time.
WITH result AS (
  WITH ids AS (SELECT DISTINCT BidRequest.id AS id FROM bid_requests WHERE BidRequest.id IS NOT NULL)
  SELECT f.log_hour, count(*) AS total_rows,
         count(CASE WHEN f.bid_response_feedback.request_id IS NULL THEN 1 END) AS null_id_rows,
         count(CASE WHEN f.bid_response_feedback.request_id IS NOT NULL AND ids.id IS NULL THEN 1 END) AS orphan_rows
  FROM bid_feedback f LEFT JOIN ids ON f.bid_response_feedback.request_id = ids.id
  GROUP BY 1
)
SELECT timezone('UTC', "log_hour") AS "log_hour", "total_rows", "null_id_rows", "orphan_rows"
FROM result
