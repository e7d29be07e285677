-- Required title assets per site and requested title length.
WITH slots AS (
  SELECT media_id, log_hour, BidRequest.site.domain AS site_domain, imp.bidfloor AS bidfloor,
         imp.bidfloorcur AS cur, imp.native.request AS req
  FROM (SELECT media_id, log_hour, BidRequest, unnest(BidRequest.imp) AS imp FROM native_requests)
), docs AS (
  SELECT *, CASE WHEN json_valid(req) THEN json_extract(req, '$.assets') END AS a FROM slots
), lists AS (
  SELECT *, CASE WHEN json_type(a) = 'ARRAY' THEN CAST(a AS JSON[])
                 WHEN json_type(a) = 'OBJECT' THEN [a] END AS assets FROM docs
)
SELECT site_domain,
       CASE WHEN json_type(e, '$.title.len') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.title.len') AS INTEGER) END AS title_len,
       count(*) AS count
FROM (SELECT site_domain, unnest(assets) AS e FROM lists)
WHERE json_type(e, '$.title') = 'OBJECT' AND json_type(e, '$.required') IN ('BIGINT', 'UBIGINT')
  AND json_extract_string(e, '$.required') = '1'
GROUP BY ALL
