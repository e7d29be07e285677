-- Distinct feedback records, each under its earliest file hour, with the number of copies.
-- Timestamps are returned as UTC wall-clock time.
WITH result AS (
  SELECT lower(hex(bid_response_feedback.request_id)) AS request_id, timestamp,
         bid_response_feedback.creative_status_code AS creative_status_code,
         bid_response_feedback.cpm_micros AS cpm_micros,
         bid_response_feedback.minimum_bid_to_win AS minimum_bid_to_win,
         bid_response_feedback.buyer_creative_id AS buyer_creative_id,
         min(log_hour) AS log_hour, count(*) AS copies
  FROM bid_feedback GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT "request_id", "timestamp", "creative_status_code", "cpm_micros", "minimum_bid_to_win", "buyer_creative_id", timezone('UTC', "log_hour") AS "log_hour", "copies"
FROM result
