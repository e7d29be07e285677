-- Bid outcomes per bid file hour; feedback matches within 300 s of the bid; unmatched bids kept.
-- Timestamps are returned as UTC wall-clock time.
WITH result AS (
  WITH b AS (SELECT BidRequest.id AS id, timestamp AS ts, log_hour FROM bid_requests WHERE is_bid),
  f AS (SELECT bid_response_feedback.request_id AS id, timestamp AS fts,
               bid_response_feedback.creative_status_code AS st, bid_response_feedback.cpm_micros AS cpm,
               bid_response_feedback.minimum_bid_to_win AS mbw FROM bid_feedback),
  j AS (SELECT b.log_hour, f.id AS fid, st, cpm, mbw FROM b LEFT JOIN f
        ON b.id = f.id AND f.fts BETWEEN b.ts - 300000000 AND b.ts + 300000000)
  SELECT log_hour,
         CASE WHEN st IN (1, 79, 80) THEN CAST(st AS VARCHAR) ELSE 'others' END AS creative_status_code,
         CASE WHEN fid IS NULL THEN 1 ELSE 0 END AS no_feedback,
         CASE WHEN cpm = 0 AND mbw = 0 THEN 1 ELSE 0 END AS is_EmptyWP,
         count(*) AS count
  FROM j GROUP BY ALL
)
SELECT timezone('UTC', "log_hour") AS "log_hour", "creative_status_code", "no_feedback", "is_EmptyWP", "count"
FROM result
