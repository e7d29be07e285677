-- Every data asset of every ad slot by required flag and data type.
WITH slots AS (
  SELECT media_id, log_hour, BidRequest.site.domain AS site_domain, imp.bidfloor AS bidfloor,
         imp.bidfloorcur AS cur, imp.native.request AS req
  FROM (SELECT media_id, log_hour, BidRequest, unnest(BidRequest.imp) AS imp FROM native_requests)
), docs AS (
  SELECT *, CASE WHEN json_valid(req) THEN json_extract(req, '$.assets') END AS a FROM slots
), lists AS (
  SELECT *, CASE WHEN json_type(a) = 'ARRAY' THEN CAST(a AS JSON[])
                 WHEN json_type(a) = 'OBJECT' THEN [a] END AS assets FROM docs
), chosen AS (
  SELECT *, list_filter(assets, lambda e: json_type(e, '$.required') IN ('BIGINT', 'UBIGINT')
                                          AND json_extract_string(e, '$.required') = '1'
                                          AND json_type(e, '$.img') = 'OBJECT')[1] AS c
  FROM lists
), sized AS (
  SELECT *, CAST(json_extract(c, '$.img.wmin') AS INTEGER) AS wmin,
            CAST(json_extract(c, '$.img.hmin') AS INTEGER) AS hmin
  FROM chosen
)
SELECT CASE WHEN json_type(e, '$.required') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.required') AS INTEGER) END AS required,
       CASE WHEN json_type(e, '$.data.type') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.data.type') AS INTEGER) END AS type,
       count(*) AS count
FROM (SELECT unnest(assets) AS e FROM lists)
WHERE json_type(e, '$.data') = 'OBJECT'
GROUP BY ALL
