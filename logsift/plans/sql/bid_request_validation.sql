-- Bid request rows per file hour by first failing check, ok, or duplicate copy.
-- Timestamps are returned as UTC wall-clock time.
WITH result AS (
  WITH r AS (
    SELECT *, CASE WHEN BidRequest IS NULL THEN 'null_request'
                   WHEN BidRequest.id IS NULL OR octet_length(BidRequest.id) <> 16 THEN 'bad_id'
                   WHEN timestamp IS NULL THEN 'null_timestamp'
                   WHEN is_bid IS NULL THEN 'null_is_bid' END AS reason
    FROM bid_requests
  ), g AS (SELECT timestamp, is_bid, BidRequest, log_hour, count(*) AS k FROM r WHERE reason IS NULL GROUP BY ALL)
  SELECT log_hour, reason, count(*) AS rows FROM r WHERE reason IS NOT NULL GROUP BY ALL
  UNION ALL SELECT log_hour, 'ok', count(*) FROM g GROUP BY ALL
  UNION ALL SELECT log_hour, 'duplicate', CAST(sum(k - 1) AS BIGINT) FROM g GROUP BY ALL HAVING sum(k - 1) > 0
)
SELECT timezone('UTC', "log_hour") AS "log_hour", "reason", "rows"
FROM result
