-- Per record of sparse_records: elements at five leaf paths (NULLs count 0; final arrays count NULL elements).
SELECT lower(hex(payload.rec_id)) AS rec_id,
       CAST(coalesce(len(payload.codes), 0) AS INTEGER) AS n_codes,
       CAST(coalesce(list_sum(list_transform(payload.branch.items, lambda i: coalesce(len(i.tags), 0))), 0) AS INTEGER) AS n_tags,
       CAST(coalesce(list_sum(list_transform(payload.deep."inner".entries, lambda e: coalesce(len(e.vals.nums), 0))), 0) AS INTEGER) AS n_nums,
       CAST(coalesce(list_sum(list_transform(payload.deep."inner".entries, lambda e: CASE WHEN e.meta.tag IS NOT NULL THEN 1 ELSE 0 END)), 0) AS INTEGER) AS n_meta_tag,
       CAST(coalesce(list_sum(list_transform(segments, lambda s: CASE WHEN s.score IS NOT NULL THEN 1 ELSE 0 END)), 0) AS INTEGER) AS n_seg_score
FROM sparse_records
