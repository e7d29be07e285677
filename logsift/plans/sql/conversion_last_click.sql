-- Distinct conversions with the last valid click of the same impression that is not later.
WITH conv AS (
  SELECT DISTINCT record_id, c.timestamp AS conv_timestamp, c.buy_order AS buy_order, c.value AS value
  FROM (SELECT record_id, unnest(convloglist_from_click) AS c FROM imp_conversions WHERE record_id IS NOT NULL)
  WHERE c.timestamp > 0
),
clicks AS (
  SELECT DISTINCT record_id, c.timestamp AS ts
  FROM (SELECT record_id, unnest(clickloglist) AS c FROM imp_clicks WHERE record_id IS NOT NULL)
  WHERE c.is_valid AND c.timestamp IS NOT NULL
)
SELECT conv.record_id, conv_timestamp, buy_order, value, max(ts) AS click_timestamp, conv_timestamp - max(ts) AS lag_seconds
FROM conv LEFT JOIN clicks ON conv.record_id = clicks.record_id AND ts <= conv_timestamp
GROUP BY conv.record_id, conv_timestamp, buy_order, value
