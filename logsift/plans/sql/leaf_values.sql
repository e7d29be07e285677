-- One row per non-NULL tag of payload.branch.items[].tags[], with its record id.
SELECT lower(hex(rec)) AS rec_id, t AS value
FROM (SELECT rec, unnest(i.tags) AS t
      FROM (SELECT payload.rec_id AS rec, unnest(payload.branch.items) AS i FROM sparse_records))
WHERE t IS NOT NULL
