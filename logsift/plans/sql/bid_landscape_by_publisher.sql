-- Matched auctions per publisher and decibel level of the minimum bid to win, with running totals and shares.
WITH bids AS (SELECT BidRequest.id AS id, BidRequest.publisher_id AS publisher_id, log_hour FROM bid_requests WHERE is_bid),
prices AS (
  SELECT bid_response_feedback.request_id AS id, log_hour AS filed,
         CAST(floor(10 * log10(bid_response_feedback.minimum_bid_to_win)) AS INTEGER) AS level
  FROM bid_feedback WHERE bid_response_feedback.minimum_bid_to_win > 0
),
levels AS (
  SELECT publisher_id, level, count(*) AS auctions
  FROM bids JOIN prices ON bids.id = prices.id AND filed BETWEEN log_hour - INTERVAL 1 HOUR AND log_hour + INTERVAL 1 HOUR
  GROUP BY ALL
)
SELECT publisher_id, level, auctions,
       CAST(sum(auctions) OVER (PARTITION BY publisher_id ORDER BY level) AS BIGINT) AS auctions_up_to,
       CAST(sum(auctions) OVER (PARTITION BY publisher_id ORDER BY level) AS DOUBLE) / sum(auctions) OVER (PARTITION BY publisher_id) AS win_share
FROM levels
