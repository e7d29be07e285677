-- The leaf catalog of sparse_records: path, type, single-leaf DDL and whether any row fills the leaf.
WITH f AS (
  SELECT bool_or("timestamp" IS NOT NULL) AS f0,
         bool_or("payload"."rec_id" IS NOT NULL) AS f1,
         bool_or("payload"."label" IS NOT NULL) AS f2,
         bool_or("payload"."reserved_int" IS NOT NULL) AS f3,
         bool_or("payload"."codes" IS NOT NULL) AS f4,
         bool_or("payload"."reserved_str" IS NOT NULL) AS f5,
         bool_or(coalesce(list_bool_or(list_transform("payload"."branch"."items", lambda x2: coalesce(x2."name" IS NOT NULL, false))), false)) AS f6,
         bool_or(coalesce(list_bool_or(list_transform("payload"."branch"."items", lambda x2: coalesce(x2."tags" IS NOT NULL, false))), false)) AS f7,
         bool_or(coalesce(list_bool_or(list_transform("payload"."branch"."items", lambda x2: coalesce(x2."slots" IS NOT NULL, false))), false)) AS f8,
         bool_or("payload"."level" IS NOT NULL) AS f9,
         bool_or("payload"."legacy"."l1" IS NOT NULL) AS f10,
         bool_or("payload"."legacy"."l2" IS NOT NULL) AS f11,
         bool_or("payload"."legacy"."l3" IS NOT NULL) AS f12,
         bool_or("payload"."deep"."note" IS NOT NULL) AS f13,
         bool_or(coalesce(list_bool_or(list_transform("payload"."deep"."inner"."entries", lambda x3: coalesce(x3."meta"."n" IS NOT NULL, false))), false)) AS f14,
         bool_or(coalesce(list_bool_or(list_transform("payload"."deep"."inner"."entries", lambda x3: coalesce(x3."meta"."flag" IS NOT NULL, false))), false)) AS f15,
         bool_or(coalesce(list_bool_or(list_transform("payload"."deep"."inner"."entries", lambda x3: coalesce(x3."meta"."tag" IS NOT NULL, false))), false)) AS f16,
         bool_or(coalesce(list_bool_or(list_transform("payload"."deep"."inner"."entries", lambda x3: coalesce(x3."vals"."nums" IS NOT NULL, false))), false)) AS f17,
         bool_or("payload"."attrs" IS NOT NULL) AS f18,
         bool_or("payload"."ext.ver" IS NOT NULL) AS f19,
         bool_or(coalesce(list_bool_or(list_transform("segments", lambda x0: coalesce(x0."seg_id" IS NOT NULL, false))), false)) AS f20,
         bool_or(coalesce(list_bool_or(list_transform("segments", lambda x0: coalesce(x0."score" IS NOT NULL, false))), false)) AS f21,
         bool_or("log_hour" IS NOT NULL) AS f22
  FROM sparse_records
), catalog AS (
  SELECT 1 AS ordinal, 'timestamp BIGINT' AS schema_DDL, 'timestamp' AS schema1d_name, 'BIGINT' AS schema1d_type, f0 AS is_nonempty FROM f
  UNION ALL SELECT 2 AS ordinal, 'payload STRUCT<rec_id: BINARY>' AS schema_DDL, 'payload.rec_id' AS schema1d_name, 'BINARY' AS schema1d_type, f1 AS is_nonempty FROM f
  UNION ALL SELECT 3 AS ordinal, 'payload STRUCT<label: STRING>' AS schema_DDL, 'payload.label' AS schema1d_name, 'STRING' AS schema1d_type, f2 AS is_nonempty FROM f
  UNION ALL SELECT 4 AS ordinal, 'payload STRUCT<reserved_int: INT>' AS schema_DDL, 'payload.reserved_int' AS schema1d_name, 'INT' AS schema1d_type, f3 AS is_nonempty FROM f
  UNION ALL SELECT 5 AS ordinal, 'payload STRUCT<codes: ARRAY<INT>>' AS schema_DDL, 'payload.codes[]' AS schema1d_name, 'INT' AS schema1d_type, f4 AS is_nonempty FROM f
  UNION ALL SELECT 6 AS ordinal, 'payload STRUCT<reserved_str: STRING>' AS schema_DDL, 'payload.reserved_str' AS schema1d_name, 'STRING' AS schema1d_type, f5 AS is_nonempty FROM f
  UNION ALL SELECT 7 AS ordinal, 'payload STRUCT<branch: STRUCT<items: ARRAY<STRUCT<name: STRING>>>>' AS schema_DDL, 'payload.branch.items[].name' AS schema1d_name, 'STRING' AS schema1d_type, f6 AS is_nonempty FROM f
  UNION ALL SELECT 8 AS ordinal, 'payload STRUCT<branch: STRUCT<items: ARRAY<STRUCT<tags: ARRAY<STRING>>>>>' AS schema_DDL, 'payload.branch.items[].tags[]' AS schema1d_name, 'STRING' AS schema1d_type, f7 AS is_nonempty FROM f
  UNION ALL SELECT 9 AS ordinal, 'payload STRUCT<branch: STRUCT<items: ARRAY<STRUCT<slots: ARRAY<INT>>>>>' AS schema_DDL, 'payload.branch.items[].slots[]' AS schema1d_name, 'INT' AS schema1d_type, f8 AS is_nonempty FROM f
  UNION ALL SELECT 10 AS ordinal, 'payload STRUCT<level: INT>' AS schema_DDL, 'payload.level' AS schema1d_name, 'INT' AS schema1d_type, f9 AS is_nonempty FROM f
  UNION ALL SELECT 11 AS ordinal, 'payload STRUCT<legacy: STRUCT<l1: INT>>' AS schema_DDL, 'payload.legacy.l1' AS schema1d_name, 'INT' AS schema1d_type, f10 AS is_nonempty FROM f
  UNION ALL SELECT 12 AS ordinal, 'payload STRUCT<legacy: STRUCT<l2: STRING>>' AS schema_DDL, 'payload.legacy.l2' AS schema1d_name, 'STRING' AS schema1d_type, f11 AS is_nonempty FROM f
  UNION ALL SELECT 13 AS ordinal, 'payload STRUCT<legacy: STRUCT<l3: STRING>>' AS schema_DDL, 'payload.legacy.l3' AS schema1d_name, 'STRING' AS schema1d_type, f12 AS is_nonempty FROM f
  UNION ALL SELECT 14 AS ordinal, 'payload STRUCT<deep: STRUCT<note: STRING>>' AS schema_DDL, 'payload.deep.note' AS schema1d_name, 'STRING' AS schema1d_type, f13 AS is_nonempty FROM f
  UNION ALL SELECT 15 AS ordinal, 'payload STRUCT<deep: STRUCT<inner: STRUCT<entries: ARRAY<STRUCT<meta: STRUCT<n: BIGINT>>>>>>' AS schema_DDL, 'payload.deep.inner.entries[].meta.n' AS schema1d_name, 'BIGINT' AS schema1d_type, f14 AS is_nonempty FROM f
  UNION ALL SELECT 16 AS ordinal, 'payload STRUCT<deep: STRUCT<inner: STRUCT<entries: ARRAY<STRUCT<meta: STRUCT<flag: BOOLEAN>>>>>>' AS schema_DDL, 'payload.deep.inner.entries[].meta.flag' AS schema1d_name, 'BOOLEAN' AS schema1d_type, f15 AS is_nonempty FROM f
  UNION ALL SELECT 17 AS ordinal, 'payload STRUCT<deep: STRUCT<inner: STRUCT<entries: ARRAY<STRUCT<meta: STRUCT<tag: STRING>>>>>>' AS schema_DDL, 'payload.deep.inner.entries[].meta.tag' AS schema1d_name, 'STRING' AS schema1d_type, f16 AS is_nonempty FROM f
  UNION ALL SELECT 18 AS ordinal, 'payload STRUCT<deep: STRUCT<inner: STRUCT<entries: ARRAY<STRUCT<vals: STRUCT<nums: ARRAY<BIGINT>>>>>>>' AS schema_DDL, 'payload.deep.inner.entries[].vals.nums[]' AS schema1d_name, 'BIGINT' AS schema1d_type, f17 AS is_nonempty FROM f
  UNION ALL SELECT 19 AS ordinal, 'payload STRUCT<attrs: MAP<STRING, STRING>>' AS schema_DDL, 'payload.attrs' AS schema1d_name, 'MAP<STRING, STRING>' AS schema1d_type, f18 AS is_nonempty FROM f
  UNION ALL SELECT 20 AS ordinal, 'payload STRUCT<`ext.ver`: STRING>' AS schema_DDL, 'payload.`ext.ver`' AS schema1d_name, 'STRING' AS schema1d_type, f19 AS is_nonempty FROM f
  UNION ALL SELECT 21 AS ordinal, 'segments ARRAY<STRUCT<seg_id: INT>>' AS schema_DDL, 'segments[].seg_id' AS schema1d_name, 'INT' AS schema1d_type, f20 AS is_nonempty FROM f
  UNION ALL SELECT 22 AS ordinal, 'segments ARRAY<STRUCT<score: DOUBLE>>' AS schema_DDL, 'segments[].score' AS schema1d_name, 'DOUBLE' AS schema1d_type, f21 AS is_nonempty FROM f
  UNION ALL SELECT 23 AS ordinal, 'log_hour TIMESTAMP' AS schema_DDL, 'log_hour' AS schema1d_name, 'TIMESTAMP' AS schema1d_type, f22 AS is_nonempty FROM f
)
SELECT ordinal, schema_DDL, schema1d_name, schema1d_type, coalesce(is_nonempty, false) AS is_nonempty FROM catalog
