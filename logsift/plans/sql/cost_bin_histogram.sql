-- Impressions, cost and clicked impressions per media and order-of-magnitude cost bin.
WITH r AS (SELECT implog.implog_info.media_id AS media_id,
                  CAST(implog.implog_info.cost_per_mille AS DOUBLE) / 1000.0 AS cost,
                  coalesce(len(list_filter(clickloglist, lambda c: c.is_valid)), 0) > 0 AS clicked
           FROM imp_clicks)
SELECT media_id, CASE WHEN cost > 0 THEN CAST(floor(log10(cost)) AS INTEGER) END AS cost_bin,
       count(*) AS impressions, sum(cost) AS total_cost, count(CASE WHEN clicked THEN 1 END) AS clicked_rows
FROM r GROUP BY ALL
