-- Bid request ids filed in more than one hour.
-- Timestamps are returned as UTC wall-clock time.
WITH result AS (
  SELECT lower(hex(BidRequest.id)) AS req_id, count(DISTINCT log_hour) AS hours, count(*) AS rows,
         min(log_hour) AS first_hour, max(log_hour) AS last_hour
  FROM bid_requests WHERE BidRequest.id IS NOT NULL
  GROUP BY BidRequest.id HAVING count(DISTINCT log_hour) > 1
)
SELECT "req_id", "hours", "rows", timezone('UTC', "first_hour") AS "first_hour", timezone('UTC', "last_hour") AS "last_hour"
FROM result
