-- Bid outcomes per bid hour, split by decibel bins of second- and first-price win prices.
-- Timestamps are returned as UTC wall-clock time.
WITH result AS (
  WITH b AS (SELECT BidRequest.id AS id, log_hour FROM bid_requests WHERE is_bid),
  f AS (SELECT bid_response_feedback.request_id AS id, log_hour AS fh,
               bid_response_feedback.creative_status_code AS st, bid_response_feedback.cpm_micros AS cpm,
               bid_response_feedback.minimum_bid_to_win AS mbw FROM bid_feedback),
  j AS (SELECT b.log_hour, f.id AS fid, st, cpm, mbw FROM b LEFT JOIN f
        ON b.id = f.id AND f.fh BETWEEN b.log_hour - INTERVAL 1 HOUR AND b.log_hour + INTERVAL 1 HOUR)
  SELECT log_hour,
         CASE WHEN st IN (1, 79, 80) THEN CAST(st AS VARCHAR) ELSE 'others' END AS creative_status_code,
         CASE WHEN fid IS NULL THEN 1 ELSE 0 END AS no_feedback,
         CASE WHEN cpm = 0 AND mbw = 0 THEN 1 ELSE 0 END AS is_EmptyWP,
         CASE WHEN cpm > 0 THEN CAST(floor(10 * log10(cpm)) AS INTEGER) END AS bin_10log10WP_2ndPriceAuction,
         CASE WHEN mbw > 0 THEN CAST(floor(10 * log10(mbw)) AS INTEGER) END AS bin_10log10WP_1stPriceAuction,
         count(*) AS count
  FROM j GROUP BY ALL
)
SELECT timezone('UTC', "log_hour") AS "log_hour", "creative_status_code", "no_feedback", "is_EmptyWP", "bin_10log10WP_2ndPriceAuction", "bin_10log10WP_1stPriceAuction", "count"
FROM result
