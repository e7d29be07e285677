-- Distinct non-NULL values at each leaf of sparse_records, looking inside every array.
SELECT 'timestamp' AS schema1d_name, count(DISTINCT v) AS levels FROM (SELECT unnest(CASE WHEN "timestamp" IS NOT NULL THEN ["timestamp"] ELSE [] END) AS v FROM sparse_records)
UNION ALL SELECT 'payload.rec_id' AS schema1d_name, count(DISTINCT v) AS levels FROM (SELECT unnest(CASE WHEN "payload"."rec_id" IS NOT NULL THEN ["payload"."rec_id"] ELSE [] END) AS v FROM sparse_records)
UNION ALL SELECT 'payload.label' AS schema1d_name, count(DISTINCT v) AS levels FROM (SELECT unnest(CASE WHEN "payload"."label" IS NOT NULL THEN ["payload"."label"] ELSE [] END) AS v FROM sparse_records)
UNION ALL SELECT 'payload.reserved_int' AS schema1d_name, count(DISTINCT v) AS levels FROM (SELECT unnest(CASE WHEN "payload"."reserved_int" IS NOT NULL THEN ["payload"."reserved_int"] ELSE [] END) AS v FROM sparse_records)
UNION ALL SELECT 'payload.codes[]' AS schema1d_name, count(DISTINCT v) AS levels FROM (SELECT unnest(coalesce(list_filter("payload"."codes", lambda v: v IS NOT NULL), [])) AS v FROM sparse_records)
UNION ALL SELECT 'payload.reserved_str' AS schema1d_name, count(DISTINCT v) AS levels FROM (SELECT unnest(CASE WHEN "payload"."reserved_str" IS NOT NULL THEN ["payload"."reserved_str"] ELSE [] END) AS v FROM sparse_records)
UNION ALL SELECT 'payload.branch.items[].name' AS schema1d_name, count(DISTINCT v) AS levels FROM (SELECT unnest(coalesce(flatten(list_transform("payload"."branch"."items", lambda x2: coalesce(CASE WHEN x2."name" IS NOT NULL THEN [x2."name"] ELSE [] END, []))), [])) AS v FROM sparse_records)
UNION ALL SELECT 'payload.branch.items[].tags[]' AS schema1d_name, count(DISTINCT v) AS levels FROM (SELECT unnest(coalesce(flatten(list_transform("payload"."branch"."items", lambda x2: coalesce(coalesce(list_filter(x2."tags", lambda v: v IS NOT NULL), []), []))), [])) AS v FROM sparse_records)
UNION ALL SELECT 'payload.branch.items[].slots[]' AS schema1d_name, count(DISTINCT v) AS levels FROM (SELECT unnest(coalesce(flatten(list_transform("payload"."branch"."items", lambda x2: coalesce(coalesce(list_filter(x2."slots", lambda v: v IS NOT NULL), []), []))), [])) AS v FROM sparse_records)
UNION ALL SELECT 'payload.level' AS schema1d_name, count(DISTINCT v) AS levels FROM (SELECT unnest(CASE WHEN "payload"."level" IS NOT NULL THEN ["payload"."level"] ELSE [] END) AS v FROM sparse_records)
UNION ALL SELECT 'payload.legacy.l1' AS schema1d_name, count(DISTINCT v) AS levels FROM (SELECT unnest(CASE WHEN "payload"."legacy"."l1" IS NOT NULL THEN ["payload"."legacy"."l1"] ELSE [] END) AS v FROM sparse_records)
UNION ALL SELECT 'payload.legacy.l2' AS schema1d_name, count(DISTINCT v) AS levels FROM (SELECT unnest(CASE WHEN "payload"."legacy"."l2" IS NOT NULL THEN ["payload"."legacy"."l2"] ELSE [] END) AS v FROM sparse_records)
UNION ALL SELECT 'payload.legacy.l3' AS schema1d_name, count(DISTINCT v) AS levels FROM (SELECT unnest(CASE WHEN "payload"."legacy"."l3" IS NOT NULL THEN ["payload"."legacy"."l3"] ELSE [] END) AS v FROM sparse_records)
UNION ALL SELECT 'payload.deep.note' AS schema1d_name, count(DISTINCT v) AS levels FROM (SELECT unnest(CASE WHEN "payload"."deep"."note" IS NOT NULL THEN ["payload"."deep"."note"] ELSE [] END) AS v FROM sparse_records)
UNION ALL SELECT 'payload.deep.inner.entries[].meta.n' AS schema1d_name, count(DISTINCT v) AS levels FROM (SELECT unnest(coalesce(flatten(list_transform("payload"."deep"."inner"."entries", lambda x3: coalesce(CASE WHEN x3."meta"."n" IS NOT NULL THEN [x3."meta"."n"] ELSE [] END, []))), [])) AS v FROM sparse_records)
UNION ALL SELECT 'payload.deep.inner.entries[].meta.flag' AS schema1d_name, count(DISTINCT v) AS levels FROM (SELECT unnest(coalesce(flatten(list_transform("payload"."deep"."inner"."entries", lambda x3: coalesce(CASE WHEN x3."meta"."flag" IS NOT NULL THEN [x3."meta"."flag"] ELSE [] END, []))), [])) AS v FROM sparse_records)
UNION ALL SELECT 'payload.deep.inner.entries[].meta.tag' AS schema1d_name, count(DISTINCT v) AS levels FROM (SELECT unnest(coalesce(flatten(list_transform("payload"."deep"."inner"."entries", lambda x3: coalesce(CASE WHEN x3."meta"."tag" IS NOT NULL THEN [x3."meta"."tag"] ELSE [] END, []))), [])) AS v FROM sparse_records)
UNION ALL SELECT 'payload.deep.inner.entries[].vals.nums[]' AS schema1d_name, count(DISTINCT v) AS levels FROM (SELECT unnest(coalesce(flatten(list_transform("payload"."deep"."inner"."entries", lambda x3: coalesce(coalesce(list_filter(x3."vals"."nums", lambda v: v IS NOT NULL), []), []))), [])) AS v FROM sparse_records)
UNION ALL SELECT 'payload.attrs' AS schema1d_name, CAST(NULL AS BIGINT) AS levels
UNION ALL SELECT 'payload.`ext.ver`' AS schema1d_name, count(DISTINCT v) AS levels FROM (SELECT unnest(CASE WHEN "payload"."ext.ver" IS NOT NULL THEN ["payload"."ext.ver"] ELSE [] END) AS v FROM sparse_records)
UNION ALL SELECT 'segments[].seg_id' AS schema1d_name, count(DISTINCT v) AS levels FROM (SELECT unnest(coalesce(flatten(list_transform("segments", lambda x0: coalesce(CASE WHEN x0."seg_id" IS NOT NULL THEN [x0."seg_id"] ELSE [] END, []))), [])) AS v FROM sparse_records)
UNION ALL SELECT 'segments[].score' AS schema1d_name, count(DISTINCT v) AS levels FROM (SELECT unnest(coalesce(flatten(list_transform("segments", lambda x0: coalesce(CASE WHEN x0."score" IS NOT NULL THEN [x0."score"] ELSE [] END, []))), [])) AS v FROM sparse_records)
UNION ALL SELECT 'log_hour' AS schema1d_name, count(DISTINCT v) AS levels FROM (SELECT unnest(CASE WHEN "log_hour" IS NOT NULL THEN ["log_hour"] ELSE [] END) AS v FROM sparse_records)
