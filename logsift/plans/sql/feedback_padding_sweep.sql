-- For paddings 0..6 h: bid rows, bid rows with a match, and matched pairs.
WITH b AS (SELECT row_number() OVER () AS rid, BidRequest.id AS id, log_hour AS bh FROM bid_requests WHERE is_bid),
f AS (SELECT bid_response_feedback.request_id AS id, log_hour AS fh FROM bid_feedback),
j AS (SELECT rid, abs(epoch(f.fh - b.bh)) / 3600 AS off FROM b JOIN f ON b.id = f.id),
hs AS (SELECT range AS h FROM range(0, 7))
SELECT CAST(h AS INTEGER) AS padding_hours,
       (SELECT count(*) FROM b) AS bid_rows,
       (SELECT count(DISTINCT rid) FROM j WHERE off <= h) AS matched_bids,
       (SELECT count(*) FROM j WHERE off <= h) AS pairs
FROM hs
