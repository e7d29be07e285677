-- Conversions and order value of the 24 file hours from every hour between the log's first and last.
WITH anchors AS (
  SELECT unnest(generate_series(min(log_hour), max(log_hour), INTERVAL 1 HOUR)) AS anchor FROM imp_conversions
), rows AS (
  SELECT row_number() OVER () AS rid, log_hour, implog.implog_info.media_id AS media_id,
         CAST(implog.implog_info.rtblog.rtblog_info.BidRequest.mobile.is_app AS INTEGER) AS is_app,
         convloglist_from_click AS convs
  FROM imp_conversions
  WHERE implog.implog_info.media_id IN (1, 3, 5, 7, 9)
), convs AS (
  SELECT DISTINCT rid, log_hour, media_id, is_app, c.timestamp AS ts, c.buy_order AS bo, c.value AS v
  FROM (SELECT rid, log_hour, media_id, is_app, unnest(convs) AS c FROM rows)
  WHERE c.timestamp > 0
)
SELECT strftime(timezone('UTC', anchor), '%Y%m%d_%H00') AS dateutc_24hr, media_id, is_app, count(*) AS Nconv,
       sum(CAST(v AS DOUBLE)) AS order_value
FROM convs JOIN anchors ON log_hour >= anchor AND log_hour < anchor + INTERVAL 24 HOUR
GROUP BY ALL
