-- Every bid with all feedback rows of its request id, any hour; unmatched bids once.
WITH b AS (SELECT BidRequest.id AS id, timestamp AS ts_bid FROM bid_requests WHERE is_bid),
f AS (SELECT bid_response_feedback.request_id AS id, timestamp AS ts_feedback,
             bid_response_feedback.creative_status_code AS creative_status_code,
             bid_response_feedback.cpm_micros AS cpm_micros,
             bid_response_feedback.minimum_bid_to_win AS minimum_bid_to_win FROM bid_feedback)
SELECT lower(hex(b.id)) AS req_id, ts_bid, ts_feedback, creative_status_code, cpm_micros, minimum_bid_to_win
FROM b LEFT JOIN f ON b.id = f.id
