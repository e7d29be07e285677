-- Elements, rows and elements per row at each leaf of sparse_records.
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
SELECT 'timestamp' AS schema1d_name, CAST(coalesce(sum(n0), 0) AS BIGINT) AS elements, count(*) AS records_total, CAST(coalesce(sum(n0), 0) AS DOUBLE) / nullif(count(*), 0) AS density FROM c
UNION ALL SELECT 'payload.rec_id' AS schema1d_name, CAST(coalesce(sum(n1), 0) AS BIGINT) AS elements, count(*) AS records_total, CAST(coalesce(sum(n1), 0) AS DOUBLE) / nullif(count(*), 0) AS density FROM c
UNION ALL SELECT 'payload.label' AS schema1d_name, CAST(coalesce(sum(n2), 0) AS BIGINT) AS elements, count(*) AS records_total, CAST(coalesce(sum(n2), 0) AS DOUBLE) / nullif(count(*), 0) AS density FROM c
UNION ALL SELECT 'payload.reserved_int' AS schema1d_name, CAST(coalesce(sum(n3), 0) AS BIGINT) AS elements, count(*) AS records_total, CAST(coalesce(sum(n3), 0) AS DOUBLE) / nullif(count(*), 0) AS density FROM c
UNION ALL SELECT 'payload.codes[]' AS schema1d_name, CAST(coalesce(sum(n4), 0) AS BIGINT) AS elements, count(*) AS records_total, CAST(coalesce(sum(n4), 0) AS DOUBLE) / nullif(count(*), 0) AS density FROM c
UNION ALL SELECT 'payload.reserved_str' AS schema1d_name, CAST(coalesce(sum(n5), 0) AS BIGINT) AS elements, count(*) AS records_total, CAST(coalesce(sum(n5), 0) AS DOUBLE) / nullif(count(*), 0) AS density FROM c
UNION ALL SELECT 'payload.branch.items[].name' AS schema1d_name, CAST(coalesce(sum(n6), 0) AS BIGINT) AS elements, count(*) AS records_total, CAST(coalesce(sum(n6), 0) AS DOUBLE) / nullif(count(*), 0) AS density FROM c
UNION ALL SELECT 'payload.branch.items[].tags[]' AS schema1d_name, CAST(coalesce(sum(n7), 0) AS BIGINT) AS elements, count(*) AS records_total, CAST(coalesce(sum(n7), 0) AS DOUBLE) / nullif(count(*), 0) AS density FROM c
UNION ALL SELECT 'payload.branch.items[].slots[]' AS schema1d_name, CAST(coalesce(sum(n8), 0) AS BIGINT) AS elements, count(*) AS records_total, CAST(coalesce(sum(n8), 0) AS DOUBLE) / nullif(count(*), 0) AS density FROM c
UNION ALL SELECT 'payload.level' AS schema1d_name, CAST(coalesce(sum(n9), 0) AS BIGINT) AS elements, count(*) AS records_total, CAST(coalesce(sum(n9), 0) AS DOUBLE) / nullif(count(*), 0) AS density FROM c
UNION ALL SELECT 'payload.legacy.l1' AS schema1d_name, CAST(coalesce(sum(n10), 0) AS BIGINT) AS elements, count(*) AS records_total, CAST(coalesce(sum(n10), 0) AS DOUBLE) / nullif(count(*), 0) AS density FROM c
UNION ALL SELECT 'payload.legacy.l2' AS schema1d_name, CAST(coalesce(sum(n11), 0) AS BIGINT) AS elements, count(*) AS records_total, CAST(coalesce(sum(n11), 0) AS DOUBLE) / nullif(count(*), 0) AS density FROM c
UNION ALL SELECT 'payload.legacy.l3' AS schema1d_name, CAST(coalesce(sum(n12), 0) AS BIGINT) AS elements, count(*) AS records_total, CAST(coalesce(sum(n12), 0) AS DOUBLE) / nullif(count(*), 0) AS density FROM c
UNION ALL SELECT 'payload.deep.note' AS schema1d_name, CAST(coalesce(sum(n13), 0) AS BIGINT) AS elements, count(*) AS records_total, CAST(coalesce(sum(n13), 0) AS DOUBLE) / nullif(count(*), 0) AS density FROM c
UNION ALL SELECT 'payload.deep.inner.entries[].meta.n' AS schema1d_name, CAST(coalesce(sum(n14), 0) AS BIGINT) AS elements, count(*) AS records_total, CAST(coalesce(sum(n14), 0) AS DOUBLE) / nullif(count(*), 0) AS density FROM c
UNION ALL SELECT 'payload.deep.inner.entries[].meta.flag' AS schema1d_name, CAST(coalesce(sum(n15), 0) AS BIGINT) AS elements, count(*) AS records_total, CAST(coalesce(sum(n15), 0) AS DOUBLE) / nullif(count(*), 0) AS density FROM c
UNION ALL SELECT 'payload.deep.inner.entries[].meta.tag' AS schema1d_name, CAST(coalesce(sum(n16), 0) AS BIGINT) AS elements, count(*) AS records_total, CAST(coalesce(sum(n16), 0) AS DOUBLE) / nullif(count(*), 0) AS density FROM c
UNION ALL SELECT 'payload.deep.inner.entries[].vals.nums[]' AS schema1d_name, CAST(coalesce(sum(n17), 0) AS BIGINT) AS elements, count(*) AS records_total, CAST(coalesce(sum(n17), 0) AS DOUBLE) / nullif(count(*), 0) AS density FROM c
UNION ALL SELECT 'payload.attrs' AS schema1d_name, CAST(coalesce(sum(n18), 0) AS BIGINT) AS elements, count(*) AS records_total, CAST(coalesce(sum(n18), 0) AS DOUBLE) / nullif(count(*), 0) AS density FROM c
UNION ALL SELECT 'payload.`ext.ver`' AS schema1d_name, CAST(coalesce(sum(n19), 0) AS BIGINT) AS elements, count(*) AS records_total, CAST(coalesce(sum(n19), 0) AS DOUBLE) / nullif(count(*), 0) AS density FROM c
UNION ALL SELECT 'segments[].seg_id' AS schema1d_name, CAST(coalesce(sum(n20), 0) AS BIGINT) AS elements, count(*) AS records_total, CAST(coalesce(sum(n20), 0) AS DOUBLE) / nullif(count(*), 0) AS density FROM c
UNION ALL SELECT 'segments[].score' AS schema1d_name, CAST(coalesce(sum(n21), 0) AS BIGINT) AS elements, count(*) AS records_total, CAST(coalesce(sum(n21), 0) AS DOUBLE) / nullif(count(*), 0) AS density FROM c
UNION ALL SELECT 'log_hour' AS schema1d_name, CAST(coalesce(sum(n22), 0) AS BIGINT) AS elements, count(*) AS records_total, CAST(coalesce(sum(n22), 0) AS DOUBLE) / nullif(count(*), 0) AS density FROM c
