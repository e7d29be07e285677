-- Clicks per whole hours from impression to click, and validity.
WITH c AS (SELECT implog.timestamp AS its, unnest(clickloglist) AS c FROM imp_clicks
           WHERE implog.timestamp IS NOT NULL)
SELECT CAST(floor((c.timestamp - its) / 3600) AS BIGINT) AS lag_hours, c.is_valid AS is_valid, count(*) AS clicks
FROM c WHERE c.timestamp IS NOT NULL GROUP BY ALL
