-- Conversions (timestamp > 0, no de-duplication) per whole hours after the impression.
WITH c AS (SELECT implog.timestamp AS its, unnest(convloglist_from_click) AS c FROM imp_conversions
           WHERE implog.timestamp IS NOT NULL)
SELECT CAST(floor((c.timestamp - its) / 3600) AS BIGINT) AS lag_hours, count(*) AS conversions,
       sum(CAST(c.value AS DOUBLE)) AS value
FROM c WHERE c.timestamp > 0 GROUP BY 1
