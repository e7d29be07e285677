-- Wins per UTC day and creative, and the clearing prices at a quarter, half and three quarters of their ranks.
WITH wins AS (
  SELECT CAST(timezone('UTC', log_hour) AS DATE) AS day, bid_response_feedback.buyer_creative_id AS buyer_creative_id,
         list_sort(list(bid_response_feedback.cpm_micros)) AS prices
  FROM bid_feedback
  WHERE bid_response_feedback.creative_status_code = 1 AND bid_response_feedback.cpm_micros > 0
  GROUP BY ALL
)
SELECT day, buyer_creative_id, len(prices) AS wins, prices[(len(prices) + 3) // 4] AS p25,
       prices[(len(prices) + 1) // 2] AS p50, prices[(3 * len(prices) + 3) // 4] AS p75
FROM wins
