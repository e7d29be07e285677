-- Impression ids whose rows differ in implog or clickloglist.
-- Timestamps are returned as UTC wall-clock time.
WITH result AS (
  WITH v AS (SELECT record_id, implog, clickloglist, count(*) AS n, min(log_hour) AS fh
             FROM imp_clicks WHERE record_id IS NOT NULL GROUP BY ALL)
  SELECT record_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS variants, min(fh) AS first_hour
  FROM v GROUP BY record_id HAVING count(*) > 1
)
SELECT "record_id", "rows", "variants", timezone('UTC', "first_hour") AS "first_hour"
FROM result
