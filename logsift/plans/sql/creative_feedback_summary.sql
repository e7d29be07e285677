-- Per buyer creative: feedback rows, won and lost rows, mean clearing price of won rows.
SELECT bid_response_feedback.buyer_creative_id AS buyer_creative_id, count(*) AS feedback_rows,
       count(CASE WHEN bid_response_feedback.creative_status_code = 1 THEN 1 END) AS won_rows,
       count(CASE WHEN bid_response_feedback.creative_status_code IN (79, 80) THEN 1 END) AS lost_rows,
       avg(CASE WHEN bid_response_feedback.creative_status_code = 1 AND bid_response_feedback.cpm_micros > 0
                THEN bid_response_feedback.cpm_micros END) AS avg_cpm_won
FROM bid_feedback WHERE bid_response_feedback IS NOT NULL GROUP BY 1
