-- Every asset of every native ad slot as a typed row.  Timestamps are returned as UTC wall-clock time.
WITH slots AS (
  SELECT log_hour, BidRequest.id AS request_id, BidRequest.site.domain AS site_domain,
         unnest(range(1, len(BidRequest.imp) + 1)) AS slot, BidRequest.imp AS imp
  FROM native_requests
), docs AS (
  SELECT *, CASE WHEN json_valid(imp[slot].native.request) THEN json_extract(imp[slot].native.request, '$.assets') END AS a
  FROM slots
), lists AS (
  SELECT *, CASE WHEN json_type(a) = 'ARRAY' THEN CAST(a AS JSON[]) WHEN json_type(a) = 'OBJECT' THEN [a] END AS assets FROM docs
), items AS (
  SELECT *, assets[position] AS e FROM (SELECT *, unnest(range(1, len(assets) + 1)) AS position FROM lists)
)
SELECT timezone('UTC', log_hour) AS log_hour, request_id, site_domain, CAST(slot AS INTEGER) AS slot,
       CAST(position AS INTEGER) AS position,
       CASE WHEN json_type(e, '$.title') = 'OBJECT' THEN 'title' WHEN json_type(e, '$.img') = 'OBJECT' THEN 'img'
            WHEN json_type(e, '$.data') = 'OBJECT' THEN 'data' END AS kind,
       CAST(json_extract(e, '$.id') AS INTEGER) AS id, CAST(json_extract(e, '$.required') AS INTEGER) AS required,
       CAST(json_extract(e, '$.title.len') AS INTEGER) AS title_len, CAST(json_extract(e, '$.img.type') AS INTEGER) AS img_type,
       CAST(json_extract(e, '$.img.wmin') AS INTEGER) AS wmin, CAST(json_extract(e, '$.img.hmin') AS INTEGER) AS hmin,
       CAST(json_extract(e, '$.data.type') AS INTEGER) AS data_type, CAST(json_extract(e, '$.data.len') AS INTEGER) AS data_len
FROM items
