-- Rows, filled records and elements per file hour and leaf of sparse_records.
-- Timestamps are returned as UTC wall-clock time.
WITH result AS (
  WITH c AS (
    SELECT log_hour AS _hour,
         CASE WHEN "timestamp" IS NOT NULL THEN 1 ELSE 0 END AS n0,
         CASE WHEN "payload"."rec_id" IS NOT NULL THEN 1 ELSE 0 END AS n1,
         CASE WHEN "payload"."label" IS NOT NULL THEN 1 ELSE 0 END AS n2,
         CASE WHEN "payload"."reserved_int" IS NOT NULL THEN 1 ELSE 0 END AS n3,
         coalesce(len("payload"."codes"), 0) AS n4,
         CASE WHEN "payload"."reserved_str" IS NOT NULL THEN 1 ELSE 0 END AS n5,
         coalesce(list_sum(list_transform("payload"."branch"."items", lambda x2: CASE WHEN x2."name" IS NOT NULL THEN 1 ELSE 0 END)), 0) AS n6,
         coalesce(list_sum(list_transform("payload"."branch"."items", lambda x2: coalesce(len(x2."tags"), 0))), 0) AS n7,
         coalesce(list_sum(list_transform("payload"."branch"."items", lambda x2: coalesce(len(x2."slots"), 0))), 0) AS n8,
         CASE WHEN "payload"."level" IS NOT NULL THEN 1 ELSE 0 END AS n9,
         CASE WHEN "payload"."legacy"."l1" IS NOT NULL THEN 1 ELSE 0 END AS n10,
         CASE WHEN "payload"."legacy"."l2" IS NOT NULL THEN 1 ELSE 0 END AS n11,
         CASE WHEN "payload"."legacy"."l3" IS NOT NULL THEN 1 ELSE 0 END AS n12,
         CASE WHEN "payload"."deep"."note" IS NOT NULL THEN 1 ELSE 0 END AS n13,
         coalesce(list_sum(list_transform("payload"."deep"."inner"."entries", lambda x3: CASE WHEN x3."meta"."n" IS NOT NULL THEN 1 ELSE 0 END)), 0) AS n14,
         coalesce(list_sum(list_transform("payload"."deep"."inner"."entries", lambda x3: CASE WHEN x3."meta"."flag" IS NOT NULL THEN 1 ELSE 0 END)), 0) AS n15,
         coalesce(list_sum(list_transform("payload"."deep"."inner"."entries", lambda x3: CASE WHEN x3."meta"."tag" IS NOT NULL THEN 1 ELSE 0 END)), 0) AS n16,
         coalesce(list_sum(list_transform("payload"."deep"."inner"."entries", lambda x3: coalesce(len(x3."vals"."nums"), 0))), 0) AS n17,
         CASE WHEN "payload"."attrs" IS NOT NULL THEN 1 ELSE 0 END AS n18,
         CASE WHEN "payload"."ext.ver" IS NOT NULL THEN 1 ELSE 0 END AS n19,
         coalesce(list_sum(list_transform("segments", lambda x0: CASE WHEN x0."seg_id" IS NOT NULL THEN 1 ELSE 0 END)), 0) AS n20,
         coalesce(list_sum(list_transform("segments", lambda x0: CASE WHEN x0."score" IS NOT NULL THEN 1 ELSE 0 END)), 0) AS n21,
         CASE WHEN "log_hour" IS NOT NULL THEN 1 ELSE 0 END AS n22
    FROM sparse_records
  )
  SELECT _hour AS log_hour, 'timestamp' AS schema1d_name, count(*) AS rows, count(CASE WHEN n0 > 0 THEN 1 END) AS records, CAST(sum(n0) AS BIGINT) AS elements FROM c GROUP BY _hour
  UNION ALL SELECT _hour AS log_hour, 'payload.rec_id' AS schema1d_name, count(*) AS rows, count(CASE WHEN n1 > 0 THEN 1 END) AS records, CAST(sum(n1) AS BIGINT) AS elements FROM c GROUP BY _hour
  UNION ALL SELECT _hour AS log_hour, 'payload.label' AS schema1d_name, count(*) AS rows, count(CASE WHEN n2 > 0 THEN 1 END) AS records, CAST(sum(n2) AS BIGINT) AS elements FROM c GROUP BY _hour
  UNION ALL SELECT _hour AS log_hour, 'payload.reserved_int' AS schema1d_name, count(*) AS rows, count(CASE WHEN n3 > 0 THEN 1 END) AS records, CAST(sum(n3) AS BIGINT) AS elements FROM c GROUP BY _hour
  UNION ALL SELECT _hour AS log_hour, 'payload.codes[]' AS schema1d_name, count(*) AS rows, count(CASE WHEN n4 > 0 THEN 1 END) AS records, CAST(sum(n4) AS BIGINT) AS elements FROM c GROUP BY _hour
  UNION ALL SELECT _hour AS log_hour, 'payload.reserved_str' AS schema1d_name, count(*) AS rows, count(CASE WHEN n5 > 0 THEN 1 END) AS records, CAST(sum(n5) AS BIGINT) AS elements FROM c GROUP BY _hour
  UNION ALL SELECT _hour AS log_hour, 'payload.branch.items[].name' AS schema1d_name, count(*) AS rows, count(CASE WHEN n6 > 0 THEN 1 END) AS records, CAST(sum(n6) AS BIGINT) AS elements FROM c GROUP BY _hour
  UNION ALL SELECT _hour AS log_hour, 'payload.branch.items[].tags[]' AS schema1d_name, count(*) AS rows, count(CASE WHEN n7 > 0 THEN 1 END) AS records, CAST(sum(n7) AS BIGINT) AS elements FROM c GROUP BY _hour
  UNION ALL SELECT _hour AS log_hour, 'payload.branch.items[].slots[]' AS schema1d_name, count(*) AS rows, count(CASE WHEN n8 > 0 THEN 1 END) AS records, CAST(sum(n8) AS BIGINT) AS elements FROM c GROUP BY _hour
  UNION ALL SELECT _hour AS log_hour, 'payload.level' AS schema1d_name, count(*) AS rows, count(CASE WHEN n9 > 0 THEN 1 END) AS records, CAST(sum(n9) AS BIGINT) AS elements FROM c GROUP BY _hour
  UNION ALL SELECT _hour AS log_hour, 'payload.legacy.l1' AS schema1d_name, count(*) AS rows, count(CASE WHEN n10 > 0 THEN 1 END) AS records, CAST(sum(n10) AS BIGINT) AS elements FROM c GROUP BY _hour
  UNION ALL SELECT _hour AS log_hour, 'payload.legacy.l2' AS schema1d_name, count(*) AS rows, count(CASE WHEN n11 > 0 THEN 1 END) AS records, CAST(sum(n11) AS BIGINT) AS elements FROM c GROUP BY _hour
  UNION ALL SELECT _hour AS log_hour, 'payload.legacy.l3' AS schema1d_name, count(*) AS rows, count(CASE WHEN n12 > 0 THEN 1 END) AS records, CAST(sum(n12) AS BIGINT) AS elements FROM c GROUP BY _hour
  UNION ALL SELECT _hour AS log_hour, 'payload.deep.note' AS schema1d_name, count(*) AS rows, count(CASE WHEN n13 > 0 THEN 1 END) AS records, CAST(sum(n13) AS BIGINT) AS elements FROM c GROUP BY _hour
  UNION ALL SELECT _hour AS log_hour, 'payload.deep.inner.entries[].meta.n' AS schema1d_name, count(*) AS rows, count(CASE WHEN n14 > 0 THEN 1 END) AS records, CAST(sum(n14) AS BIGINT) AS elements FROM c GROUP BY _hour
  UNION ALL SELECT _hour AS log_hour, 'payload.deep.inner.entries[].meta.flag' AS schema1d_name, count(*) AS rows, count(CASE WHEN n15 > 0 THEN 1 END) AS records, CAST(sum(n15) AS BIGINT) AS elements FROM c GROUP BY _hour
  UNION ALL SELECT _hour AS log_hour, 'payload.deep.inner.entries[].meta.tag' AS schema1d_name, count(*) AS rows, count(CASE WHEN n16 > 0 THEN 1 END) AS records, CAST(sum(n16) AS BIGINT) AS elements FROM c GROUP BY _hour
  UNION ALL SELECT _hour AS log_hour, 'payload.deep.inner.entries[].vals.nums[]' AS schema1d_name, count(*) AS rows, count(CASE WHEN n17 > 0 THEN 1 END) AS records, CAST(sum(n17) AS BIGINT) AS elements FROM c GROUP BY _hour
  UNION ALL SELECT _hour AS log_hour, 'payload.attrs' AS schema1d_name, count(*) AS rows, count(CASE WHEN n18 > 0 THEN 1 END) AS records, CAST(sum(n18) AS BIGINT) AS elements FROM c GROUP BY _hour
  UNION ALL SELECT _hour AS log_hour, 'payload.`ext.ver`' AS schema1d_name, count(*) AS rows, count(CASE WHEN n19 > 0 THEN 1 END) AS records, CAST(sum(n19) AS BIGINT) AS elements FROM c GROUP BY _hour
  UNION ALL SELECT _hour AS log_hour, 'segments[].seg_id' AS schema1d_name, count(*) AS rows, count(CASE WHEN n20 > 0 THEN 1 END) AS records, CAST(sum(n20) AS BIGINT) AS elements FROM c GROUP BY _hour
  UNION ALL SELECT _hour AS log_hour, 'segments[].score' AS schema1d_name, count(*) AS rows, count(CASE WHEN n21 > 0 THEN 1 END) AS records, CAST(sum(n21) AS BIGINT) AS elements FROM c GROUP BY _hour
  UNION ALL SELECT _hour AS log_hour, 'log_hour' AS schema1d_name, count(*) AS rows, count(CASE WHEN n22 > 0 THEN 1 END) AS records, CAST(sum(n22) AS BIGINT) AS elements FROM c GROUP BY _hour
)
SELECT timezone('UTC', "log_hour") AS "log_hour", "schema1d_name", "rows", "records", "elements"
FROM result
