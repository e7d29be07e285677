-- Whether any record of sparse_records holds an element at each leaf.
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
SELECT 'timestamp' AS schema1d_name, count(CASE WHEN n0 > 0 THEN 1 END) > 0 AS exists FROM c
UNION ALL SELECT 'payload.rec_id' AS schema1d_name, count(CASE WHEN n1 > 0 THEN 1 END) > 0 AS exists FROM c
UNION ALL SELECT 'payload.label' AS schema1d_name, count(CASE WHEN n2 > 0 THEN 1 END) > 0 AS exists FROM c
UNION ALL SELECT 'payload.reserved_int' AS schema1d_name, count(CASE WHEN n3 > 0 THEN 1 END) > 0 AS exists FROM c
UNION ALL SELECT 'payload.codes[]' AS schema1d_name, count(CASE WHEN n4 > 0 THEN 1 END) > 0 AS exists FROM c
UNION ALL SELECT 'payload.reserved_str' AS schema1d_name, count(CASE WHEN n5 > 0 THEN 1 END) > 0 AS exists FROM c
UNION ALL SELECT 'payload.branch.items[].name' AS schema1d_name, count(CASE WHEN n6 > 0 THEN 1 END) > 0 AS exists FROM c
UNION ALL SELECT 'payload.branch.items[].tags[]' AS schema1d_name, count(CASE WHEN n7 > 0 THEN 1 END) > 0 AS exists FROM c
UNION ALL SELECT 'payload.branch.items[].slots[]' AS schema1d_name, count(CASE WHEN n8 > 0 THEN 1 END) > 0 AS exists FROM c
UNION ALL SELECT 'payload.level' AS schema1d_name, count(CASE WHEN n9 > 0 THEN 1 END) > 0 AS exists FROM c
UNION ALL SELECT 'payload.legacy.l1' AS schema1d_name, count(CASE WHEN n10 > 0 THEN 1 END) > 0 AS exists FROM c
UNION ALL SELECT 'payload.legacy.l2' AS schema1d_name, count(CASE WHEN n11 > 0 THEN 1 END) > 0 AS exists FROM c
UNION ALL SELECT 'payload.legacy.l3' AS schema1d_name, count(CASE WHEN n12 > 0 THEN 1 END) > 0 AS exists FROM c
UNION ALL SELECT 'payload.deep.note' AS schema1d_name, count(CASE WHEN n13 > 0 THEN 1 END) > 0 AS exists FROM c
UNION ALL SELECT 'payload.deep.inner.entries[].meta.n' AS schema1d_name, count(CASE WHEN n14 > 0 THEN 1 END) > 0 AS exists FROM c
UNION ALL SELECT 'payload.deep.inner.entries[].meta.flag' AS schema1d_name, count(CASE WHEN n15 > 0 THEN 1 END) > 0 AS exists FROM c
UNION ALL SELECT 'payload.deep.inner.entries[].meta.tag' AS schema1d_name, count(CASE WHEN n16 > 0 THEN 1 END) > 0 AS exists FROM c
UNION ALL SELECT 'payload.deep.inner.entries[].vals.nums[]' AS schema1d_name, count(CASE WHEN n17 > 0 THEN 1 END) > 0 AS exists FROM c
UNION ALL SELECT 'payload.attrs' AS schema1d_name, count(CASE WHEN n18 > 0 THEN 1 END) > 0 AS exists FROM c
UNION ALL SELECT 'payload.`ext.ver`' AS schema1d_name, count(CASE WHEN n19 > 0 THEN 1 END) > 0 AS exists FROM c
UNION ALL SELECT 'segments[].seg_id' AS schema1d_name, count(CASE WHEN n20 > 0 THEN 1 END) > 0 AS exists FROM c
UNION ALL SELECT 'segments[].score' AS schema1d_name, count(CASE WHEN n21 > 0 THEN 1 END) > 0 AS exists FROM c
UNION ALL SELECT 'log_hour' AS schema1d_name, count(CASE WHEN n22 > 0 THEN 1 END) > 0 AS exists FROM c
