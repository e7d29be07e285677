-- Impressions, cost and clicked impressions per file hour and advertiser.
-- Timestamps are returned as UTC wall-clock time.
WITH result AS (
  SELECT log_hour, implog.implog_info.advertiser_id AS advertiser_id, count(*) AS impressions,
         sum(CAST(implog.implog_info.cost_per_mille AS DOUBLE) / 1000.0) AS cost,
         count(CASE WHEN coalesce(len(list_filter(clickloglist, lambda c: c.is_valid)), 0) > 0 THEN 1 END) AS clicked
  FROM imp_clicks GROUP BY ALL
)
SELECT timezone('UTC', "log_hour") AS "log_hour", "advertiser_id", "impressions", "cost", "clicked"
FROM result
