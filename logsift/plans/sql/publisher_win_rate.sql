-- Per publisher: bid rows, bid rows won per padded feedback, and the win rate.
WITH b AS (SELECT row_number() OVER () AS rid, BidRequest.id AS id, log_hour,
                  BidRequest.publisher_id AS publisher_id FROM bid_requests WHERE is_bid),
w AS (SELECT DISTINCT b.rid FROM b JOIN bid_feedback f
      ON b.id = f.bid_response_feedback.request_id AND f.bid_response_feedback.creative_status_code = 1
      AND f.log_hour BETWEEN b.log_hour - INTERVAL 1 HOUR AND b.log_hour + INTERVAL 1 HOUR)
SELECT publisher_id, count(*) AS bids, count(w.rid) AS won, count(w.rid) / count(*) AS win_rate
FROM b LEFT JOIN w USING (rid) GROUP BY publisher_id
