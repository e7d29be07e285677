-- Records per shape of payload.branch.items[].tags[]: per-item tag counts as concatenated digits.
SELECT coalesce(array_to_string(list_transform(payload.branch.items,
                lambda i: CAST(coalesce(len(i.tags), 0) AS VARCHAR)), ''), '') AS shape,
       count(*) AS records
FROM sparse_records GROUP BY 1
