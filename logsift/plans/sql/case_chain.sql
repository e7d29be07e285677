-- Requests per file hour and traffic class; the first matching rule wins.
-- Timestamps are returned as UTC wall-clock time.
WITH result AS (
  SELECT log_hour,
         CASE WHEN NOT coalesce(is_bid, false) THEN 'not_bid'
              WHEN BidRequest.mobile.is_app THEN 'app'
              WHEN NOT BidRequest.mobile.is_app THEN 'mobileweb'
              ELSE 'others' END AS traffic_class,
         count(*) AS requests
  FROM bid_requests GROUP BY ALL
)
SELECT timezone('UTC', "log_hour") AS "log_hour", "traffic_class", "requests"
FROM result
