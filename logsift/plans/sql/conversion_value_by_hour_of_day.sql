-- Conversions and order value per UTC hour of day of the file hour and media, over all days.
WITH rows AS (
  SELECT row_number() OVER () AS rid,
         CAST(hour(timezone('UTC', log_hour)) AS INTEGER) AS hour_of_day,
         implog.implog_info.media_id AS media_id,
         convloglist_from_click AS convs
  FROM imp_conversions
  WHERE implog.implog_info.media_id IN (1, 3, 5, 7, 9)
), convs AS (
  SELECT DISTINCT rid, hour_of_day, media_id, c.timestamp AS ts, c.buy_order AS bo, c.value AS v
  FROM (SELECT rid, hour_of_day, media_id, unnest(convs) AS c FROM rows)
  WHERE c.timestamp > 0
)
SELECT hour_of_day, media_id, count(*) AS Nconv, sum(CAST(v AS DOUBLE)) AS order_value
FROM convs GROUP BY ALL
