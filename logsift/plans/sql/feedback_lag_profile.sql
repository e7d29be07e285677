-- Matched bid/feedback pairs per whole hours from the bid's file hour to the feedback's.
WITH b AS (SELECT BidRequest.id AS id, log_hour AS bh FROM bid_requests WHERE is_bid),
f AS (SELECT bid_response_feedback.request_id AS id, log_hour AS fh FROM bid_feedback)
SELECT CAST(floor(epoch(f.fh - b.bh) / 3600) AS INTEGER) AS hour_offset, count(*) AS pairs,
       count(DISTINCT b.id) AS bids
FROM b JOIN f ON b.id = f.id GROUP BY 1
