-- Hourly conversion reports as written to TSV: a 0-based index per report in key order.
WITH rows AS (
  SELECT row_number() OVER () AS rid,
         strftime(timezone('UTC', log_hour), '%Y%m%d_%H00') AS dateutc_24hr,
         implog.implog_info.media_id AS media_id,
         CASE WHEN implog.implog_info.rtblog.rtblog_info.BidRequest.mobile.is_app THEN 1
              WHEN NOT implog.implog_info.rtblog.rtblog_info.BidRequest.mobile.is_app THEN 0 END AS is_app,
         convloglist_from_click AS convs
  FROM imp_conversions
  WHERE implog.implog_info.media_id IN (1, 3, 5, 7, 9)
), convs AS (
  SELECT DISTINCT rid, dateutc_24hr, media_id, is_app, c.timestamp AS ts, c.buy_order AS bo, c.value AS v
  FROM (SELECT rid, dateutc_24hr, media_id, is_app, unnest(convs) AS c FROM rows)
  WHERE c.timestamp > 0
), rep AS (
  SELECT dateutc_24hr, media_id, is_app, count(*) AS Nconv, sum(CAST(v AS DOUBLE)) AS order_value
  FROM convs GROUP BY ALL
)
SELECT CAST(row_number() OVER (PARTITION BY dateutc_24hr ORDER BY media_id NULLS FIRST, is_app NULLS FIRST) - 1 AS INTEGER) AS idx,
       dateutc_24hr, media_id, is_app, Nconv, order_value
FROM rep
