-- Bid outcomes per publisher and app flag over all hours, with the padded feedback join.
WITH b AS (SELECT BidRequest.id AS id, log_hour, BidRequest.publisher_id AS publisher_id,
                  BidRequest.mobile.is_app AS is_app FROM bid_requests WHERE is_bid),
f AS (SELECT bid_response_feedback.request_id AS id, log_hour AS fh,
             bid_response_feedback.creative_status_code AS st FROM bid_feedback),
j AS (SELECT b.publisher_id, b.is_app, f.id AS fid, st FROM b LEFT JOIN f
      ON b.id = f.id AND f.fh BETWEEN b.log_hour - INTERVAL 1 HOUR AND b.log_hour + INTERVAL 1 HOUR)
SELECT publisher_id, is_app,
       CASE WHEN st IN (1, 79, 80) THEN CAST(st AS VARCHAR) ELSE 'others' END AS creative_status_code,
       CASE WHEN fid IS NULL THEN 1 ELSE 0 END AS no_feedback,
       count(*) AS count
FROM j GROUP BY ALL
