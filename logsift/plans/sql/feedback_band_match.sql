-- Every bid with the feedback of its request id within 300 s of the bid, ends inclusive.
WITH b AS (SELECT BidRequest.id AS id, timestamp AS ts_bid FROM bid_requests WHERE is_bid),
f AS (SELECT bid_response_feedback.request_id AS id, timestamp AS ts_feedback,
             bid_response_feedback.creative_status_code AS creative_status_code FROM bid_feedback)
SELECT lower(hex(b.id)) AS req_id, ts_bid, ts_feedback, ts_feedback - ts_bid AS lag_us, creative_status_code
FROM b LEFT JOIN f ON b.id = f.id AND f.ts_feedback BETWEEN b.ts_bid - 300000000 AND b.ts_bid + 300000000
