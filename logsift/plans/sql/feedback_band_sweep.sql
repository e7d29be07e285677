-- For bands of 30 s to 1 h: bid rows, bid rows with feedback inside the band, and pairs.
WITH b AS (SELECT row_number() OVER () AS rid, BidRequest.id AS id, timestamp AS ts FROM bid_requests WHERE is_bid),
f AS (SELECT bid_response_feedback.request_id AS id, timestamp AS fts FROM bid_feedback
      WHERE bid_response_feedback.request_id IS NOT NULL),
j AS (SELECT rid, abs(f.fts - b.ts) AS lag FROM b JOIN f ON b.id = f.id WHERE b.ts IS NOT NULL),
bands AS (SELECT unnest([30, 60, 120, 300, 600, 1800, 3600]) AS s)
SELECT CAST(s AS INTEGER) AS band_seconds,
       (SELECT count(*) FROM b) AS bid_rows,
       (SELECT count(DISTINCT rid) FROM j WHERE lag <= CAST(s AS BIGINT) * 1000000) AS matched_bids,
       (SELECT count(*) FROM j WHERE lag <= CAST(s AS BIGINT) * 1000000) AS pairs
FROM bands
