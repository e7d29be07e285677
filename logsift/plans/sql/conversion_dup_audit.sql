-- Per media: conversions with timestamp > 0, those left after per-row de-duplication, and removed.
WITH r AS (SELECT row_number() OVER () AS rid, implog.implog_info.media_id AS media_id,
                  convloglist_from_click AS cl FROM imp_conversions),
e AS (SELECT rid, unnest(cl) AS c FROM r),
k AS (SELECT rid, count(*) AS kept FROM e WHERE c.timestamp > 0 GROUP BY rid),
d AS (SELECT rid, count(*) AS dk
      FROM (SELECT DISTINCT rid, c.timestamp, c.buy_order, c.value FROM e WHERE c.timestamp > 0) GROUP BY rid)
SELECT media_id, CAST(coalesce(sum(kept), 0) AS BIGINT) AS kept, CAST(coalesce(sum(dk), 0) AS BIGINT) AS distinct_kept,
       CAST(coalesce(sum(kept), 0) - coalesce(sum(dk), 0) AS BIGINT) AS removed
FROM r LEFT JOIN k USING (rid) LEFT JOIN d USING (rid) GROUP BY media_id
