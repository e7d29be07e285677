-- Per provider table: declared, non-empty and filled leaves, mean density and total distinct values.
SELECT 'bid_requests' AS provider, 11 AS declared_leaves, CAST(CASE WHEN f0 THEN 1 ELSE 0 END + CASE WHEN f1 THEN 1 ELSE 0 END + CASE WHEN f2 THEN 1 ELSE 0 END + CASE WHEN f3 THEN 1 ELSE 0 END + CASE WHEN f4 THEN 1 ELSE 0 END + CASE WHEN f5 THEN 1 ELSE 0 END + CASE WHEN f6 THEN 1 ELSE 0 END + CASE WHEN f7 THEN 1 ELSE 0 END + CASE WHEN f8 THEN 1 ELSE 0 END + CASE WHEN f9 THEN 1 ELSE 0 END + CASE WHEN f10 THEN 1 ELSE 0 END AS INTEGER) AS nonempty_leaves,
       CAST(CASE WHEN r0 > 0 THEN 1 ELSE 0 END + CASE WHEN r1 > 0 THEN 1 ELSE 0 END + CASE WHEN r2 > 0 THEN 1 ELSE 0 END + CASE WHEN r3 > 0 THEN 1 ELSE 0 END + CASE WHEN r4 > 0 THEN 1 ELSE 0 END + CASE WHEN r5 > 0 THEN 1 ELSE 0 END + CASE WHEN r6 > 0 THEN 1 ELSE 0 END + CASE WHEN r7 > 0 THEN 1 ELSE 0 END + CASE WHEN r8 > 0 THEN 1 ELSE 0 END + CASE WHEN r9 > 0 THEN 1 ELSE 0 END + CASE WHEN r10 > 0 THEN 1 ELSE 0 END AS INTEGER) AS filled_leaves, (CAST(e0 AS DOUBLE) / rows + CAST(e1 AS DOUBLE) / rows + CAST(e2 AS DOUBLE) / rows + CAST(e3 AS DOUBLE) / rows + CAST(e4 AS DOUBLE) / rows + CAST(e5 AS DOUBLE) / rows + CAST(e6 AS DOUBLE) / rows + CAST(e7 AS DOUBLE) / rows + CAST(e8 AS DOUBLE) / rows + CAST(e9 AS DOUBLE) / rows + CAST(e10 AS DOUBLE) / rows) / 11 AS mean_density,
       CAST((SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "timestamp" IS NOT NULL THEN ["timestamp"] ELSE [] END) AS v FROM bid_requests)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "is_bid" IS NOT NULL THEN ["is_bid"] ELSE [] END) AS v FROM bid_requests)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "BidRequest"."id" IS NOT NULL THEN ["BidRequest"."id"] ELSE [] END) AS v FROM bid_requests)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "BidRequest"."google_query_id" IS NOT NULL THEN ["BidRequest"."google_query_id"] ELSE [] END) AS v FROM bid_requests)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "BidRequest"."publisher_id" IS NOT NULL THEN ["BidRequest"."publisher_id"] ELSE [] END) AS v FROM bid_requests)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "BidRequest"."url" IS NOT NULL THEN ["BidRequest"."url"] ELSE [] END) AS v FROM bid_requests)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "BidRequest"."user_agent" IS NOT NULL THEN ["BidRequest"."user_agent"] ELSE [] END) AS v FROM bid_requests)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "BidRequest"."mobile"."is_app" IS NOT NULL THEN ["BidRequest"."mobile"."is_app"] ELSE [] END) AS v FROM bid_requests)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "BidRequest"."mobile"."app_id" IS NOT NULL THEN ["BidRequest"."mobile"."app_id"] ELSE [] END) AS v FROM bid_requests)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(coalesce(flatten(list_transform("BidRequest"."adslot", lambda x1: coalesce(coalesce(flatten(list_transform(x1."native_ad_template", lambda x0: coalesce(CASE WHEN x0."required_fields" IS NOT NULL THEN [x0."required_fields"] ELSE [] END, []))), []), []))), [])) AS v FROM bid_requests)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "log_hour" IS NOT NULL THEN ["log_hour"] ELSE [] END) AS v FROM bid_requests)) AS BIGINT) AS total_levels
FROM (SELECT count(*) AS rows,
      count(CASE WHEN CASE WHEN "timestamp" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r0, coalesce(sum(CASE WHEN "timestamp" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e0, coalesce(bool_or("timestamp" IS NOT NULL), false) AS f0,
      count(CASE WHEN CASE WHEN "is_bid" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r1, coalesce(sum(CASE WHEN "is_bid" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e1, coalesce(bool_or("is_bid" IS NOT NULL), false) AS f1,
      count(CASE WHEN CASE WHEN "BidRequest"."id" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r2, coalesce(sum(CASE WHEN "BidRequest"."id" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e2, coalesce(bool_or("BidRequest"."id" IS NOT NULL), false) AS f2,
      count(CASE WHEN CASE WHEN "BidRequest"."google_query_id" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r3, coalesce(sum(CASE WHEN "BidRequest"."google_query_id" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e3, coalesce(bool_or("BidRequest"."google_query_id" IS NOT NULL), false) AS f3,
      count(CASE WHEN CASE WHEN "BidRequest"."publisher_id" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r4, coalesce(sum(CASE WHEN "BidRequest"."publisher_id" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e4, coalesce(bool_or("BidRequest"."publisher_id" IS NOT NULL), false) AS f4,
      count(CASE WHEN CASE WHEN "BidRequest"."url" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r5, coalesce(sum(CASE WHEN "BidRequest"."url" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e5, coalesce(bool_or("BidRequest"."url" IS NOT NULL), false) AS f5,
      count(CASE WHEN CASE WHEN "BidRequest"."user_agent" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r6, coalesce(sum(CASE WHEN "BidRequest"."user_agent" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e6, coalesce(bool_or("BidRequest"."user_agent" IS NOT NULL), false) AS f6,
      count(CASE WHEN CASE WHEN "BidRequest"."mobile"."is_app" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r7, coalesce(sum(CASE WHEN "BidRequest"."mobile"."is_app" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e7, coalesce(bool_or("BidRequest"."mobile"."is_app" IS NOT NULL), false) AS f7,
      count(CASE WHEN CASE WHEN "BidRequest"."mobile"."app_id" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r8, coalesce(sum(CASE WHEN "BidRequest"."mobile"."app_id" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e8, coalesce(bool_or("BidRequest"."mobile"."app_id" IS NOT NULL), false) AS f8,
      count(CASE WHEN coalesce(list_sum(list_transform("BidRequest"."adslot", lambda x1: coalesce(list_sum(list_transform(x1."native_ad_template", lambda x0: CASE WHEN x0."required_fields" IS NOT NULL THEN 1 ELSE 0 END)), 0))), 0) > 0 THEN 1 END) AS r9, coalesce(sum(coalesce(list_sum(list_transform("BidRequest"."adslot", lambda x1: coalesce(list_sum(list_transform(x1."native_ad_template", lambda x0: CASE WHEN x0."required_fields" IS NOT NULL THEN 1 ELSE 0 END)), 0))), 0)), 0) AS e9, coalesce(bool_or(coalesce(list_bool_or(list_transform("BidRequest"."adslot", lambda x1: coalesce(coalesce(list_bool_or(list_transform(x1."native_ad_template", lambda x0: coalesce(x0."required_fields" IS NOT NULL, false))), false), false))), false)), false) AS f9,
      count(CASE WHEN CASE WHEN "log_hour" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r10, coalesce(sum(CASE WHEN "log_hour" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e10, coalesce(bool_or("log_hour" IS NOT NULL), false) AS f10
      FROM bid_requests)
UNION ALL
SELECT 'native_requests' AS provider, 13 AS declared_leaves, CAST(CASE WHEN f0 THEN 1 ELSE 0 END + CASE WHEN f1 THEN 1 ELSE 0 END + CASE WHEN f2 THEN 1 ELSE 0 END + CASE WHEN f3 THEN 1 ELSE 0 END + CASE WHEN f4 THEN 1 ELSE 0 END + CASE WHEN f5 THEN 1 ELSE 0 END + CASE WHEN f6 THEN 1 ELSE 0 END + CASE WHEN f7 THEN 1 ELSE 0 END + CASE WHEN f8 THEN 1 ELSE 0 END + CASE WHEN f9 THEN 1 ELSE 0 END + CASE WHEN f10 THEN 1 ELSE 0 END + CASE WHEN f11 THEN 1 ELSE 0 END + CASE WHEN f12 THEN 1 ELSE 0 END AS INTEGER) AS nonempty_leaves,
       CAST(CASE WHEN r0 > 0 THEN 1 ELSE 0 END + CASE WHEN r1 > 0 THEN 1 ELSE 0 END + CASE WHEN r2 > 0 THEN 1 ELSE 0 END + CASE WHEN r3 > 0 THEN 1 ELSE 0 END + CASE WHEN r4 > 0 THEN 1 ELSE 0 END + CASE WHEN r5 > 0 THEN 1 ELSE 0 END + CASE WHEN r6 > 0 THEN 1 ELSE 0 END + CASE WHEN r7 > 0 THEN 1 ELSE 0 END + CASE WHEN r8 > 0 THEN 1 ELSE 0 END + CASE WHEN r9 > 0 THEN 1 ELSE 0 END + CASE WHEN r10 > 0 THEN 1 ELSE 0 END + CASE WHEN r11 > 0 THEN 1 ELSE 0 END + CASE WHEN r12 > 0 THEN 1 ELSE 0 END AS INTEGER) AS filled_leaves, (CAST(e0 AS DOUBLE) / rows + CAST(e1 AS DOUBLE) / rows + CAST(e2 AS DOUBLE) / rows + CAST(e3 AS DOUBLE) / rows + CAST(e4 AS DOUBLE) / rows + CAST(e5 AS DOUBLE) / rows + CAST(e6 AS DOUBLE) / rows + CAST(e7 AS DOUBLE) / rows + CAST(e8 AS DOUBLE) / rows + CAST(e9 AS DOUBLE) / rows + CAST(e10 AS DOUBLE) / rows + CAST(e11 AS DOUBLE) / rows + CAST(e12 AS DOUBLE) / rows) / 13 AS mean_density,
       CAST((SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "timestamp" IS NOT NULL THEN ["timestamp"] ELSE [] END) AS v FROM native_requests)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "is_bid" IS NOT NULL THEN ["is_bid"] ELSE [] END) AS v FROM native_requests)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "media_id" IS NOT NULL THEN ["media_id"] ELSE [] END) AS v FROM native_requests)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "BidRequest"."id" IS NOT NULL THEN ["BidRequest"."id"] ELSE [] END) AS v FROM native_requests)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "BidRequest"."site"."page" IS NOT NULL THEN ["BidRequest"."site"."page"] ELSE [] END) AS v FROM native_requests)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "BidRequest"."site"."domain" IS NOT NULL THEN ["BidRequest"."site"."domain"] ELSE [] END) AS v FROM native_requests)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "BidRequest"."site"."name" IS NOT NULL THEN ["BidRequest"."site"."name"] ELSE [] END) AS v FROM native_requests)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(coalesce(flatten(list_transform("BidRequest"."imp", lambda x1: coalesce(CASE WHEN x1."id" IS NOT NULL THEN [x1."id"] ELSE [] END, []))), [])) AS v FROM native_requests)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(coalesce(flatten(list_transform("BidRequest"."imp", lambda x1: coalesce(CASE WHEN x1."tagid" IS NOT NULL THEN [x1."tagid"] ELSE [] END, []))), [])) AS v FROM native_requests)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(coalesce(flatten(list_transform("BidRequest"."imp", lambda x1: coalesce(CASE WHEN x1."bidfloor" IS NOT NULL THEN [x1."bidfloor"] ELSE [] END, []))), [])) AS v FROM native_requests)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(coalesce(flatten(list_transform("BidRequest"."imp", lambda x1: coalesce(CASE WHEN x1."bidfloorcur" IS NOT NULL THEN [x1."bidfloorcur"] ELSE [] END, []))), [])) AS v FROM native_requests)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(coalesce(flatten(list_transform("BidRequest"."imp", lambda x1: coalesce(CASE WHEN x1."native"."request" IS NOT NULL THEN [x1."native"."request"] ELSE [] END, []))), [])) AS v FROM native_requests)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "log_hour" IS NOT NULL THEN ["log_hour"] ELSE [] END) AS v FROM native_requests)) AS BIGINT) AS total_levels
FROM (SELECT count(*) AS rows,
      count(CASE WHEN CASE WHEN "timestamp" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r0, coalesce(sum(CASE WHEN "timestamp" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e0, coalesce(bool_or("timestamp" IS NOT NULL), false) AS f0,
      count(CASE WHEN CASE WHEN "is_bid" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r1, coalesce(sum(CASE WHEN "is_bid" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e1, coalesce(bool_or("is_bid" IS NOT NULL), false) AS f1,
      count(CASE WHEN CASE WHEN "media_id" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r2, coalesce(sum(CASE WHEN "media_id" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e2, coalesce(bool_or("media_id" IS NOT NULL), false) AS f2,
      count(CASE WHEN CASE WHEN "BidRequest"."id" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r3, coalesce(sum(CASE WHEN "BidRequest"."id" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e3, coalesce(bool_or("BidRequest"."id" IS NOT NULL), false) AS f3,
      count(CASE WHEN CASE WHEN "BidRequest"."site"."page" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r4, coalesce(sum(CASE WHEN "BidRequest"."site"."page" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e4, coalesce(bool_or("BidRequest"."site"."page" IS NOT NULL), false) AS f4,
      count(CASE WHEN CASE WHEN "BidRequest"."site"."domain" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r5, coalesce(sum(CASE WHEN "BidRequest"."site"."domain" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e5, coalesce(bool_or("BidRequest"."site"."domain" IS NOT NULL), false) AS f5,
      count(CASE WHEN CASE WHEN "BidRequest"."site"."name" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r6, coalesce(sum(CASE WHEN "BidRequest"."site"."name" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e6, coalesce(bool_or("BidRequest"."site"."name" IS NOT NULL), false) AS f6,
      count(CASE WHEN coalesce(list_sum(list_transform("BidRequest"."imp", lambda x1: CASE WHEN x1."id" IS NOT NULL THEN 1 ELSE 0 END)), 0) > 0 THEN 1 END) AS r7, coalesce(sum(coalesce(list_sum(list_transform("BidRequest"."imp", lambda x1: CASE WHEN x1."id" IS NOT NULL THEN 1 ELSE 0 END)), 0)), 0) AS e7, coalesce(bool_or(coalesce(list_bool_or(list_transform("BidRequest"."imp", lambda x1: coalesce(x1."id" IS NOT NULL, false))), false)), false) AS f7,
      count(CASE WHEN coalesce(list_sum(list_transform("BidRequest"."imp", lambda x1: CASE WHEN x1."tagid" IS NOT NULL THEN 1 ELSE 0 END)), 0) > 0 THEN 1 END) AS r8, coalesce(sum(coalesce(list_sum(list_transform("BidRequest"."imp", lambda x1: CASE WHEN x1."tagid" IS NOT NULL THEN 1 ELSE 0 END)), 0)), 0) AS e8, coalesce(bool_or(coalesce(list_bool_or(list_transform("BidRequest"."imp", lambda x1: coalesce(x1."tagid" IS NOT NULL, false))), false)), false) AS f8,
      count(CASE WHEN coalesce(list_sum(list_transform("BidRequest"."imp", lambda x1: CASE WHEN x1."bidfloor" IS NOT NULL THEN 1 ELSE 0 END)), 0) > 0 THEN 1 END) AS r9, coalesce(sum(coalesce(list_sum(list_transform("BidRequest"."imp", lambda x1: CASE WHEN x1."bidfloor" IS NOT NULL THEN 1 ELSE 0 END)), 0)), 0) AS e9, coalesce(bool_or(coalesce(list_bool_or(list_transform("BidRequest"."imp", lambda x1: coalesce(x1."bidfloor" IS NOT NULL, false))), false)), false) AS f9,
      count(CASE WHEN coalesce(list_sum(list_transform("BidRequest"."imp", lambda x1: CASE WHEN x1."bidfloorcur" IS NOT NULL THEN 1 ELSE 0 END)), 0) > 0 THEN 1 END) AS r10, coalesce(sum(coalesce(list_sum(list_transform("BidRequest"."imp", lambda x1: CASE WHEN x1."bidfloorcur" IS NOT NULL THEN 1 ELSE 0 END)), 0)), 0) AS e10, coalesce(bool_or(coalesce(list_bool_or(list_transform("BidRequest"."imp", lambda x1: coalesce(x1."bidfloorcur" IS NOT NULL, false))), false)), false) AS f10,
      count(CASE WHEN coalesce(list_sum(list_transform("BidRequest"."imp", lambda x1: CASE WHEN x1."native"."request" IS NOT NULL THEN 1 ELSE 0 END)), 0) > 0 THEN 1 END) AS r11, coalesce(sum(coalesce(list_sum(list_transform("BidRequest"."imp", lambda x1: CASE WHEN x1."native"."request" IS NOT NULL THEN 1 ELSE 0 END)), 0)), 0) AS e11, coalesce(bool_or(coalesce(list_bool_or(list_transform("BidRequest"."imp", lambda x1: coalesce(x1."native"."request" IS NOT NULL, false))), false)), false) AS f11,
      count(CASE WHEN CASE WHEN "log_hour" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r12, coalesce(sum(CASE WHEN "log_hour" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e12, coalesce(bool_or("log_hour" IS NOT NULL), false) AS f12
      FROM native_requests)
UNION ALL
SELECT 'imp_clicks' AS provider, 13 AS declared_leaves, CAST(CASE WHEN f0 THEN 1 ELSE 0 END + CASE WHEN f1 THEN 1 ELSE 0 END + CASE WHEN f2 THEN 1 ELSE 0 END + CASE WHEN f3 THEN 1 ELSE 0 END + CASE WHEN f4 THEN 1 ELSE 0 END + CASE WHEN f5 THEN 1 ELSE 0 END + CASE WHEN f6 THEN 1 ELSE 0 END + CASE WHEN f7 THEN 1 ELSE 0 END + CASE WHEN f8 THEN 1 ELSE 0 END + CASE WHEN f9 THEN 1 ELSE 0 END + CASE WHEN f10 THEN 1 ELSE 0 END + CASE WHEN f11 THEN 1 ELSE 0 END + CASE WHEN f12 THEN 1 ELSE 0 END AS INTEGER) AS nonempty_leaves,
       CAST(CASE WHEN r0 > 0 THEN 1 ELSE 0 END + CASE WHEN r1 > 0 THEN 1 ELSE 0 END + CASE WHEN r2 > 0 THEN 1 ELSE 0 END + CASE WHEN r3 > 0 THEN 1 ELSE 0 END + CASE WHEN r4 > 0 THEN 1 ELSE 0 END + CASE WHEN r5 > 0 THEN 1 ELSE 0 END + CASE WHEN r6 > 0 THEN 1 ELSE 0 END + CASE WHEN r7 > 0 THEN 1 ELSE 0 END + CASE WHEN r8 > 0 THEN 1 ELSE 0 END + CASE WHEN r9 > 0 THEN 1 ELSE 0 END + CASE WHEN r10 > 0 THEN 1 ELSE 0 END + CASE WHEN r11 > 0 THEN 1 ELSE 0 END + CASE WHEN r12 > 0 THEN 1 ELSE 0 END AS INTEGER) AS filled_leaves, (CAST(e0 AS DOUBLE) / rows + CAST(e1 AS DOUBLE) / rows + CAST(e2 AS DOUBLE) / rows + CAST(e3 AS DOUBLE) / rows + CAST(e4 AS DOUBLE) / rows + CAST(e5 AS DOUBLE) / rows + CAST(e6 AS DOUBLE) / rows + CAST(e7 AS DOUBLE) / rows + CAST(e8 AS DOUBLE) / rows + CAST(e9 AS DOUBLE) / rows + CAST(e10 AS DOUBLE) / rows + CAST(e11 AS DOUBLE) / rows + CAST(e12 AS DOUBLE) / rows) / 13 AS mean_density,
       CAST((SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "record_id" IS NOT NULL THEN ["record_id"] ELSE [] END) AS v FROM imp_clicks)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "implog"."timestamp" IS NOT NULL THEN ["implog"."timestamp"] ELSE [] END) AS v FROM imp_clicks)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "implog"."implog_info"."media_id" IS NOT NULL THEN ["implog"."implog_info"."media_id"] ELSE [] END) AS v FROM imp_clicks)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "implog"."implog_info"."advertiser_id" IS NOT NULL THEN ["implog"."implog_info"."advertiser_id"] ELSE [] END) AS v FROM imp_clicks)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "implog"."implog_info"."cost_per_mille" IS NOT NULL THEN ["implog"."implog_info"."cost_per_mille"] ELSE [] END) AS v FROM imp_clicks)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "implog"."implog_info"."rtblog"."timestamp" IS NOT NULL THEN ["implog"."implog_info"."rtblog"."timestamp"] ELSE [] END) AS v FROM imp_clicks)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "implog"."implog_info"."rtblog"."rtblog_info"."BidRequest"."url" IS NOT NULL THEN ["implog"."implog_info"."rtblog"."rtblog_info"."BidRequest"."url"] ELSE [] END) AS v FROM imp_clicks)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "implog"."implog_info"."rtblog"."rtblog_info"."BidRequest"."user_agent" IS NOT NULL THEN ["implog"."implog_info"."rtblog"."rtblog_info"."BidRequest"."user_agent"] ELSE [] END) AS v FROM imp_clicks)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "implog"."implog_info"."rtblog"."rtblog_info"."BidRequest"."mobile"."is_app" IS NOT NULL THEN ["implog"."implog_info"."rtblog"."rtblog_info"."BidRequest"."mobile"."is_app"] ELSE [] END) AS v FROM imp_clicks)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "implog"."implog_info"."rtblog"."rtblog_info"."BidRequest"."mobile"."app_id" IS NOT NULL THEN ["implog"."implog_info"."rtblog"."rtblog_info"."BidRequest"."mobile"."app_id"] ELSE [] END) AS v FROM imp_clicks)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(coalesce(flatten(list_transform("clickloglist", lambda x0: coalesce(CASE WHEN x0."timestamp" IS NOT NULL THEN [x0."timestamp"] ELSE [] END, []))), [])) AS v FROM imp_clicks)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(coalesce(flatten(list_transform("clickloglist", lambda x0: coalesce(CASE WHEN x0."is_valid" IS NOT NULL THEN [x0."is_valid"] ELSE [] END, []))), [])) AS v FROM imp_clicks)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "log_hour" IS NOT NULL THEN ["log_hour"] ELSE [] END) AS v FROM imp_clicks)) AS BIGINT) AS total_levels
FROM (SELECT count(*) AS rows,
      count(CASE WHEN CASE WHEN "record_id" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r0, coalesce(sum(CASE WHEN "record_id" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e0, coalesce(bool_or("record_id" IS NOT NULL), false) AS f0,
      count(CASE WHEN CASE WHEN "implog"."timestamp" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r1, coalesce(sum(CASE WHEN "implog"."timestamp" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e1, coalesce(bool_or("implog"."timestamp" IS NOT NULL), false) AS f1,
      count(CASE WHEN CASE WHEN "implog"."implog_info"."media_id" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r2, coalesce(sum(CASE WHEN "implog"."implog_info"."media_id" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e2, coalesce(bool_or("implog"."implog_info"."media_id" IS NOT NULL), false) AS f2,
      count(CASE WHEN CASE WHEN "implog"."implog_info"."advertiser_id" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r3, coalesce(sum(CASE WHEN "implog"."implog_info"."advertiser_id" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e3, coalesce(bool_or("implog"."implog_info"."advertiser_id" IS NOT NULL), false) AS f3,
      count(CASE WHEN CASE WHEN "implog"."implog_info"."cost_per_mille" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r4, coalesce(sum(CASE WHEN "implog"."implog_info"."cost_per_mille" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e4, coalesce(bool_or("implog"."implog_info"."cost_per_mille" IS NOT NULL), false) AS f4,
      count(CASE WHEN CASE WHEN "implog"."implog_info"."rtblog"."timestamp" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r5, coalesce(sum(CASE WHEN "implog"."implog_info"."rtblog"."timestamp" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e5, coalesce(bool_or("implog"."implog_info"."rtblog"."timestamp" IS NOT NULL), false) AS f5,
      count(CASE WHEN CASE WHEN "implog"."implog_info"."rtblog"."rtblog_info"."BidRequest"."url" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r6, coalesce(sum(CASE WHEN "implog"."implog_info"."rtblog"."rtblog_info"."BidRequest"."url" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e6, coalesce(bool_or("implog"."implog_info"."rtblog"."rtblog_info"."BidRequest"."url" IS NOT NULL), false) AS f6,
      count(CASE WHEN CASE WHEN "implog"."implog_info"."rtblog"."rtblog_info"."BidRequest"."user_agent" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r7, coalesce(sum(CASE WHEN "implog"."implog_info"."rtblog"."rtblog_info"."BidRequest"."user_agent" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e7, coalesce(bool_or("implog"."implog_info"."rtblog"."rtblog_info"."BidRequest"."user_agent" IS NOT NULL), false) AS f7,
      count(CASE WHEN CASE WHEN "implog"."implog_info"."rtblog"."rtblog_info"."BidRequest"."mobile"."is_app" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r8, coalesce(sum(CASE WHEN "implog"."implog_info"."rtblog"."rtblog_info"."BidRequest"."mobile"."is_app" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e8, coalesce(bool_or("implog"."implog_info"."rtblog"."rtblog_info"."BidRequest"."mobile"."is_app" IS NOT NULL), false) AS f8,
      count(CASE WHEN CASE WHEN "implog"."implog_info"."rtblog"."rtblog_info"."BidRequest"."mobile"."app_id" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r9, coalesce(sum(CASE WHEN "implog"."implog_info"."rtblog"."rtblog_info"."BidRequest"."mobile"."app_id" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e9, coalesce(bool_or("implog"."implog_info"."rtblog"."rtblog_info"."BidRequest"."mobile"."app_id" IS NOT NULL), false) AS f9,
      count(CASE WHEN coalesce(list_sum(list_transform("clickloglist", lambda x0: CASE WHEN x0."timestamp" IS NOT NULL THEN 1 ELSE 0 END)), 0) > 0 THEN 1 END) AS r10, coalesce(sum(coalesce(list_sum(list_transform("clickloglist", lambda x0: CASE WHEN x0."timestamp" IS NOT NULL THEN 1 ELSE 0 END)), 0)), 0) AS e10, coalesce(bool_or(coalesce(list_bool_or(list_transform("clickloglist", lambda x0: coalesce(x0."timestamp" IS NOT NULL, false))), false)), false) AS f10,
      count(CASE WHEN coalesce(list_sum(list_transform("clickloglist", lambda x0: CASE WHEN x0."is_valid" IS NOT NULL THEN 1 ELSE 0 END)), 0) > 0 THEN 1 END) AS r11, coalesce(sum(coalesce(list_sum(list_transform("clickloglist", lambda x0: CASE WHEN x0."is_valid" IS NOT NULL THEN 1 ELSE 0 END)), 0)), 0) AS e11, coalesce(bool_or(coalesce(list_bool_or(list_transform("clickloglist", lambda x0: coalesce(x0."is_valid" IS NOT NULL, false))), false)), false) AS f11,
      count(CASE WHEN CASE WHEN "log_hour" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r12, coalesce(sum(CASE WHEN "log_hour" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e12, coalesce(bool_or("log_hour" IS NOT NULL), false) AS f12
      FROM imp_clicks)
UNION ALL
SELECT 'imp_conversions' AS provider, 15 AS declared_leaves, CAST(CASE WHEN f0 THEN 1 ELSE 0 END + CASE WHEN f1 THEN 1 ELSE 0 END + CASE WHEN f2 THEN 1 ELSE 0 END + CASE WHEN f3 THEN 1 ELSE 0 END + CASE WHEN f4 THEN 1 ELSE 0 END + CASE WHEN f5 THEN 1 ELSE 0 END + CASE WHEN f6 THEN 1 ELSE 0 END + CASE WHEN f7 THEN 1 ELSE 0 END + CASE WHEN f8 THEN 1 ELSE 0 END + CASE WHEN f9 THEN 1 ELSE 0 END + CASE WHEN f10 THEN 1 ELSE 0 END + CASE WHEN f11 THEN 1 ELSE 0 END + CASE WHEN f12 THEN 1 ELSE 0 END + CASE WHEN f13 THEN 1 ELSE 0 END + CASE WHEN f14 THEN 1 ELSE 0 END AS INTEGER) AS nonempty_leaves,
       CAST(CASE WHEN r0 > 0 THEN 1 ELSE 0 END + CASE WHEN r1 > 0 THEN 1 ELSE 0 END + CASE WHEN r2 > 0 THEN 1 ELSE 0 END + CASE WHEN r3 > 0 THEN 1 ELSE 0 END + CASE WHEN r4 > 0 THEN 1 ELSE 0 END + CASE WHEN r5 > 0 THEN 1 ELSE 0 END + CASE WHEN r6 > 0 THEN 1 ELSE 0 END + CASE WHEN r7 > 0 THEN 1 ELSE 0 END + CASE WHEN r8 > 0 THEN 1 ELSE 0 END + CASE WHEN r9 > 0 THEN 1 ELSE 0 END + CASE WHEN r10 > 0 THEN 1 ELSE 0 END + CASE WHEN r11 > 0 THEN 1 ELSE 0 END + CASE WHEN r12 > 0 THEN 1 ELSE 0 END + CASE WHEN r13 > 0 THEN 1 ELSE 0 END + CASE WHEN r14 > 0 THEN 1 ELSE 0 END AS INTEGER) AS filled_leaves, (CAST(e0 AS DOUBLE) / rows + CAST(e1 AS DOUBLE) / rows + CAST(e2 AS DOUBLE) / rows + CAST(e3 AS DOUBLE) / rows + CAST(e4 AS DOUBLE) / rows + CAST(e5 AS DOUBLE) / rows + CAST(e6 AS DOUBLE) / rows + CAST(e7 AS DOUBLE) / rows + CAST(e8 AS DOUBLE) / rows + CAST(e9 AS DOUBLE) / rows + CAST(e10 AS DOUBLE) / rows + CAST(e11 AS DOUBLE) / rows + CAST(e12 AS DOUBLE) / rows + CAST(e13 AS DOUBLE) / rows + CAST(e14 AS DOUBLE) / rows) / 15 AS mean_density,
       CAST((SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "record_id" IS NOT NULL THEN ["record_id"] ELSE [] END) AS v FROM imp_conversions)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "implog"."timestamp" IS NOT NULL THEN ["implog"."timestamp"] ELSE [] END) AS v FROM imp_conversions)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "implog"."implog_info"."media_id" IS NOT NULL THEN ["implog"."implog_info"."media_id"] ELSE [] END) AS v FROM imp_conversions)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "implog"."implog_info"."advertiser_id" IS NOT NULL THEN ["implog"."implog_info"."advertiser_id"] ELSE [] END) AS v FROM imp_conversions)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "implog"."implog_info"."cost_per_mille" IS NOT NULL THEN ["implog"."implog_info"."cost_per_mille"] ELSE [] END) AS v FROM imp_conversions)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "implog"."implog_info"."rtblog"."timestamp" IS NOT NULL THEN ["implog"."implog_info"."rtblog"."timestamp"] ELSE [] END) AS v FROM imp_conversions)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "implog"."implog_info"."rtblog"."rtblog_info"."BidRequest"."url" IS NOT NULL THEN ["implog"."implog_info"."rtblog"."rtblog_info"."BidRequest"."url"] ELSE [] END) AS v FROM imp_conversions)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "implog"."implog_info"."rtblog"."rtblog_info"."BidRequest"."user_agent" IS NOT NULL THEN ["implog"."implog_info"."rtblog"."rtblog_info"."BidRequest"."user_agent"] ELSE [] END) AS v FROM imp_conversions)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "implog"."implog_info"."rtblog"."rtblog_info"."BidRequest"."mobile"."is_app" IS NOT NULL THEN ["implog"."implog_info"."rtblog"."rtblog_info"."BidRequest"."mobile"."is_app"] ELSE [] END) AS v FROM imp_conversions)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "implog"."implog_info"."rtblog"."rtblog_info"."BidRequest"."mobile"."app_id" IS NOT NULL THEN ["implog"."implog_info"."rtblog"."rtblog_info"."BidRequest"."mobile"."app_id"] ELSE [] END) AS v FROM imp_conversions)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(coalesce(flatten(list_transform("convloglist_from_click", lambda x0: coalesce(CASE WHEN x0."timestamp" IS NOT NULL THEN [x0."timestamp"] ELSE [] END, []))), [])) AS v FROM imp_conversions)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(coalesce(flatten(list_transform("convloglist_from_click", lambda x0: coalesce(CASE WHEN x0."conversion_id" IS NOT NULL THEN [x0."conversion_id"] ELSE [] END, []))), [])) AS v FROM imp_conversions)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(coalesce(flatten(list_transform("convloglist_from_click", lambda x0: coalesce(CASE WHEN x0."buy_order" IS NOT NULL THEN [x0."buy_order"] ELSE [] END, []))), [])) AS v FROM imp_conversions)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(coalesce(flatten(list_transform("convloglist_from_click", lambda x0: coalesce(CASE WHEN x0."value" IS NOT NULL THEN [x0."value"] ELSE [] END, []))), [])) AS v FROM imp_conversions)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "log_hour" IS NOT NULL THEN ["log_hour"] ELSE [] END) AS v FROM imp_conversions)) AS BIGINT) AS total_levels
FROM (SELECT count(*) AS rows,
      count(CASE WHEN CASE WHEN "record_id" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r0, coalesce(sum(CASE WHEN "record_id" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e0, coalesce(bool_or("record_id" IS NOT NULL), false) AS f0,
      count(CASE WHEN CASE WHEN "implog"."timestamp" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r1, coalesce(sum(CASE WHEN "implog"."timestamp" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e1, coalesce(bool_or("implog"."timestamp" IS NOT NULL), false) AS f1,
      count(CASE WHEN CASE WHEN "implog"."implog_info"."media_id" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r2, coalesce(sum(CASE WHEN "implog"."implog_info"."media_id" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e2, coalesce(bool_or("implog"."implog_info"."media_id" IS NOT NULL), false) AS f2,
      count(CASE WHEN CASE WHEN "implog"."implog_info"."advertiser_id" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r3, coalesce(sum(CASE WHEN "implog"."implog_info"."advertiser_id" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e3, coalesce(bool_or("implog"."implog_info"."advertiser_id" IS NOT NULL), false) AS f3,
      count(CASE WHEN CASE WHEN "implog"."implog_info"."cost_per_mille" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r4, coalesce(sum(CASE WHEN "implog"."implog_info"."cost_per_mille" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e4, coalesce(bool_or("implog"."implog_info"."cost_per_mille" IS NOT NULL), false) AS f4,
      count(CASE WHEN CASE WHEN "implog"."implog_info"."rtblog"."timestamp" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r5, coalesce(sum(CASE WHEN "implog"."implog_info"."rtblog"."timestamp" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e5, coalesce(bool_or("implog"."implog_info"."rtblog"."timestamp" IS NOT NULL), false) AS f5,
      count(CASE WHEN CASE WHEN "implog"."implog_info"."rtblog"."rtblog_info"."BidRequest"."url" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r6, coalesce(sum(CASE WHEN "implog"."implog_info"."rtblog"."rtblog_info"."BidRequest"."url" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e6, coalesce(bool_or("implog"."implog_info"."rtblog"."rtblog_info"."BidRequest"."url" IS NOT NULL), false) AS f6,
      count(CASE WHEN CASE WHEN "implog"."implog_info"."rtblog"."rtblog_info"."BidRequest"."user_agent" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r7, coalesce(sum(CASE WHEN "implog"."implog_info"."rtblog"."rtblog_info"."BidRequest"."user_agent" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e7, coalesce(bool_or("implog"."implog_info"."rtblog"."rtblog_info"."BidRequest"."user_agent" IS NOT NULL), false) AS f7,
      count(CASE WHEN CASE WHEN "implog"."implog_info"."rtblog"."rtblog_info"."BidRequest"."mobile"."is_app" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r8, coalesce(sum(CASE WHEN "implog"."implog_info"."rtblog"."rtblog_info"."BidRequest"."mobile"."is_app" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e8, coalesce(bool_or("implog"."implog_info"."rtblog"."rtblog_info"."BidRequest"."mobile"."is_app" IS NOT NULL), false) AS f8,
      count(CASE WHEN CASE WHEN "implog"."implog_info"."rtblog"."rtblog_info"."BidRequest"."mobile"."app_id" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r9, coalesce(sum(CASE WHEN "implog"."implog_info"."rtblog"."rtblog_info"."BidRequest"."mobile"."app_id" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e9, coalesce(bool_or("implog"."implog_info"."rtblog"."rtblog_info"."BidRequest"."mobile"."app_id" IS NOT NULL), false) AS f9,
      count(CASE WHEN coalesce(list_sum(list_transform("convloglist_from_click", lambda x0: CASE WHEN x0."timestamp" IS NOT NULL THEN 1 ELSE 0 END)), 0) > 0 THEN 1 END) AS r10, coalesce(sum(coalesce(list_sum(list_transform("convloglist_from_click", lambda x0: CASE WHEN x0."timestamp" IS NOT NULL THEN 1 ELSE 0 END)), 0)), 0) AS e10, coalesce(bool_or(coalesce(list_bool_or(list_transform("convloglist_from_click", lambda x0: coalesce(x0."timestamp" IS NOT NULL, false))), false)), false) AS f10,
      count(CASE WHEN coalesce(list_sum(list_transform("convloglist_from_click", lambda x0: CASE WHEN x0."conversion_id" IS NOT NULL THEN 1 ELSE 0 END)), 0) > 0 THEN 1 END) AS r11, coalesce(sum(coalesce(list_sum(list_transform("convloglist_from_click", lambda x0: CASE WHEN x0."conversion_id" IS NOT NULL THEN 1 ELSE 0 END)), 0)), 0) AS e11, coalesce(bool_or(coalesce(list_bool_or(list_transform("convloglist_from_click", lambda x0: coalesce(x0."conversion_id" IS NOT NULL, false))), false)), false) AS f11,
      count(CASE WHEN coalesce(list_sum(list_transform("convloglist_from_click", lambda x0: CASE WHEN x0."buy_order" IS NOT NULL THEN 1 ELSE 0 END)), 0) > 0 THEN 1 END) AS r12, coalesce(sum(coalesce(list_sum(list_transform("convloglist_from_click", lambda x0: CASE WHEN x0."buy_order" IS NOT NULL THEN 1 ELSE 0 END)), 0)), 0) AS e12, coalesce(bool_or(coalesce(list_bool_or(list_transform("convloglist_from_click", lambda x0: coalesce(x0."buy_order" IS NOT NULL, false))), false)), false) AS f12,
      count(CASE WHEN coalesce(list_sum(list_transform("convloglist_from_click", lambda x0: CASE WHEN x0."value" IS NOT NULL THEN 1 ELSE 0 END)), 0) > 0 THEN 1 END) AS r13, coalesce(sum(coalesce(list_sum(list_transform("convloglist_from_click", lambda x0: CASE WHEN x0."value" IS NOT NULL THEN 1 ELSE 0 END)), 0)), 0) AS e13, coalesce(bool_or(coalesce(list_bool_or(list_transform("convloglist_from_click", lambda x0: coalesce(x0."value" IS NOT NULL, false))), false)), false) AS f13,
      count(CASE WHEN CASE WHEN "log_hour" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r14, coalesce(sum(CASE WHEN "log_hour" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e14, coalesce(bool_or("log_hour" IS NOT NULL), false) AS f14
      FROM imp_conversions)
UNION ALL
SELECT 'sparse_records' AS provider, 23 AS declared_leaves, CAST(CASE WHEN f0 THEN 1 ELSE 0 END + CASE WHEN f1 THEN 1 ELSE 0 END + CASE WHEN f2 THEN 1 ELSE 0 END + CASE WHEN f3 THEN 1 ELSE 0 END + CASE WHEN f4 THEN 1 ELSE 0 END + CASE WHEN f5 THEN 1 ELSE 0 END + CASE WHEN f6 THEN 1 ELSE 0 END + CASE WHEN f7 THEN 1 ELSE 0 END + CASE WHEN f8 THEN 1 ELSE 0 END + CASE WHEN f9 THEN 1 ELSE 0 END + CASE WHEN f10 THEN 1 ELSE 0 END + CASE WHEN f11 THEN 1 ELSE 0 END + CASE WHEN f12 THEN 1 ELSE 0 END + CASE WHEN f13 THEN 1 ELSE 0 END + CASE WHEN f14 THEN 1 ELSE 0 END + CASE WHEN f15 THEN 1 ELSE 0 END + CASE WHEN f16 THEN 1 ELSE 0 END + CASE WHEN f17 THEN 1 ELSE 0 END + CASE WHEN f18 THEN 1 ELSE 0 END + CASE WHEN f19 THEN 1 ELSE 0 END + CASE WHEN f20 THEN 1 ELSE 0 END + CASE WHEN f21 THEN 1 ELSE 0 END + CASE WHEN f22 THEN 1 ELSE 0 END AS INTEGER) AS nonempty_leaves,
       CAST(CASE WHEN r0 > 0 THEN 1 ELSE 0 END + CASE WHEN r1 > 0 THEN 1 ELSE 0 END + CASE WHEN r2 > 0 THEN 1 ELSE 0 END + CASE WHEN r3 > 0 THEN 1 ELSE 0 END + CASE WHEN r4 > 0 THEN 1 ELSE 0 END + CASE WHEN r5 > 0 THEN 1 ELSE 0 END + CASE WHEN r6 > 0 THEN 1 ELSE 0 END + CASE WHEN r7 > 0 THEN 1 ELSE 0 END + CASE WHEN r8 > 0 THEN 1 ELSE 0 END + CASE WHEN r9 > 0 THEN 1 ELSE 0 END + CASE WHEN r10 > 0 THEN 1 ELSE 0 END + CASE WHEN r11 > 0 THEN 1 ELSE 0 END + CASE WHEN r12 > 0 THEN 1 ELSE 0 END + CASE WHEN r13 > 0 THEN 1 ELSE 0 END + CASE WHEN r14 > 0 THEN 1 ELSE 0 END + CASE WHEN r15 > 0 THEN 1 ELSE 0 END + CASE WHEN r16 > 0 THEN 1 ELSE 0 END + CASE WHEN r17 > 0 THEN 1 ELSE 0 END + CASE WHEN r18 > 0 THEN 1 ELSE 0 END + CASE WHEN r19 > 0 THEN 1 ELSE 0 END + CASE WHEN r20 > 0 THEN 1 ELSE 0 END + CASE WHEN r21 > 0 THEN 1 ELSE 0 END + CASE WHEN r22 > 0 THEN 1 ELSE 0 END AS INTEGER) AS filled_leaves, (CAST(e0 AS DOUBLE) / rows + CAST(e1 AS DOUBLE) / rows + CAST(e2 AS DOUBLE) / rows + CAST(e3 AS DOUBLE) / rows + CAST(e4 AS DOUBLE) / rows + CAST(e5 AS DOUBLE) / rows + CAST(e6 AS DOUBLE) / rows + CAST(e7 AS DOUBLE) / rows + CAST(e8 AS DOUBLE) / rows + CAST(e9 AS DOUBLE) / rows + CAST(e10 AS DOUBLE) / rows + CAST(e11 AS DOUBLE) / rows + CAST(e12 AS DOUBLE) / rows + CAST(e13 AS DOUBLE) / rows + CAST(e14 AS DOUBLE) / rows + CAST(e15 AS DOUBLE) / rows + CAST(e16 AS DOUBLE) / rows + CAST(e17 AS DOUBLE) / rows + CAST(e18 AS DOUBLE) / rows + CAST(e19 AS DOUBLE) / rows + CAST(e20 AS DOUBLE) / rows + CAST(e21 AS DOUBLE) / rows + CAST(e22 AS DOUBLE) / rows) / 23 AS mean_density,
       CAST((SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "timestamp" IS NOT NULL THEN ["timestamp"] ELSE [] END) AS v FROM sparse_records)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "payload"."rec_id" IS NOT NULL THEN ["payload"."rec_id"] ELSE [] END) AS v FROM sparse_records)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "payload"."label" IS NOT NULL THEN ["payload"."label"] ELSE [] END) AS v FROM sparse_records)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "payload"."reserved_int" IS NOT NULL THEN ["payload"."reserved_int"] ELSE [] END) AS v FROM sparse_records)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(coalesce(list_filter("payload"."codes", lambda v: v IS NOT NULL), [])) AS v FROM sparse_records)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "payload"."reserved_str" IS NOT NULL THEN ["payload"."reserved_str"] ELSE [] END) AS v FROM sparse_records)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(coalesce(flatten(list_transform("payload"."branch"."items", lambda x2: coalesce(CASE WHEN x2."name" IS NOT NULL THEN [x2."name"] ELSE [] END, []))), [])) AS v FROM sparse_records)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(coalesce(flatten(list_transform("payload"."branch"."items", lambda x2: coalesce(coalesce(list_filter(x2."tags", lambda v: v IS NOT NULL), []), []))), [])) AS v FROM sparse_records)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(coalesce(flatten(list_transform("payload"."branch"."items", lambda x2: coalesce(coalesce(list_filter(x2."slots", lambda v: v IS NOT NULL), []), []))), [])) AS v FROM sparse_records)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "payload"."level" IS NOT NULL THEN ["payload"."level"] ELSE [] END) AS v FROM sparse_records)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "payload"."legacy"."l1" IS NOT NULL THEN ["payload"."legacy"."l1"] ELSE [] END) AS v FROM sparse_records)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "payload"."legacy"."l2" IS NOT NULL THEN ["payload"."legacy"."l2"] ELSE [] END) AS v FROM sparse_records)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "payload"."legacy"."l3" IS NOT NULL THEN ["payload"."legacy"."l3"] ELSE [] END) AS v FROM sparse_records)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "payload"."deep"."note" IS NOT NULL THEN ["payload"."deep"."note"] ELSE [] END) AS v FROM sparse_records)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(coalesce(flatten(list_transform("payload"."deep"."inner"."entries", lambda x3: coalesce(CASE WHEN x3."meta"."n" IS NOT NULL THEN [x3."meta"."n"] ELSE [] END, []))), [])) AS v FROM sparse_records)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(coalesce(flatten(list_transform("payload"."deep"."inner"."entries", lambda x3: coalesce(CASE WHEN x3."meta"."flag" IS NOT NULL THEN [x3."meta"."flag"] ELSE [] END, []))), [])) AS v FROM sparse_records)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(coalesce(flatten(list_transform("payload"."deep"."inner"."entries", lambda x3: coalesce(CASE WHEN x3."meta"."tag" IS NOT NULL THEN [x3."meta"."tag"] ELSE [] END, []))), [])) AS v FROM sparse_records)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(coalesce(flatten(list_transform("payload"."deep"."inner"."entries", lambda x3: coalesce(coalesce(list_filter(x3."vals"."nums", lambda v: v IS NOT NULL), []), []))), [])) AS v FROM sparse_records)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "payload"."ext.ver" IS NOT NULL THEN ["payload"."ext.ver"] ELSE [] END) AS v FROM sparse_records)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(coalesce(flatten(list_transform("segments", lambda x0: coalesce(CASE WHEN x0."seg_id" IS NOT NULL THEN [x0."seg_id"] ELSE [] END, []))), [])) AS v FROM sparse_records)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(coalesce(flatten(list_transform("segments", lambda x0: coalesce(CASE WHEN x0."score" IS NOT NULL THEN [x0."score"] ELSE [] END, []))), [])) AS v FROM sparse_records)) + (SELECT count(DISTINCT v) FROM (SELECT unnest(CASE WHEN "log_hour" IS NOT NULL THEN ["log_hour"] ELSE [] END) AS v FROM sparse_records)) AS BIGINT) AS total_levels
FROM (SELECT count(*) AS rows,
      count(CASE WHEN CASE WHEN "timestamp" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r0, coalesce(sum(CASE WHEN "timestamp" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e0, coalesce(bool_or("timestamp" IS NOT NULL), false) AS f0,
      count(CASE WHEN CASE WHEN "payload"."rec_id" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r1, coalesce(sum(CASE WHEN "payload"."rec_id" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e1, coalesce(bool_or("payload"."rec_id" IS NOT NULL), false) AS f1,
      count(CASE WHEN CASE WHEN "payload"."label" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r2, coalesce(sum(CASE WHEN "payload"."label" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e2, coalesce(bool_or("payload"."label" IS NOT NULL), false) AS f2,
      count(CASE WHEN CASE WHEN "payload"."reserved_int" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r3, coalesce(sum(CASE WHEN "payload"."reserved_int" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e3, coalesce(bool_or("payload"."reserved_int" IS NOT NULL), false) AS f3,
      count(CASE WHEN coalesce(len("payload"."codes"), 0) > 0 THEN 1 END) AS r4, coalesce(sum(coalesce(len("payload"."codes"), 0)), 0) AS e4, coalesce(bool_or("payload"."codes" IS NOT NULL), false) AS f4,
      count(CASE WHEN CASE WHEN "payload"."reserved_str" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r5, coalesce(sum(CASE WHEN "payload"."reserved_str" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e5, coalesce(bool_or("payload"."reserved_str" IS NOT NULL), false) AS f5,
      count(CASE WHEN coalesce(list_sum(list_transform("payload"."branch"."items", lambda x2: CASE WHEN x2."name" IS NOT NULL THEN 1 ELSE 0 END)), 0) > 0 THEN 1 END) AS r6, coalesce(sum(coalesce(list_sum(list_transform("payload"."branch"."items", lambda x2: CASE WHEN x2."name" IS NOT NULL THEN 1 ELSE 0 END)), 0)), 0) AS e6, coalesce(bool_or(coalesce(list_bool_or(list_transform("payload"."branch"."items", lambda x2: coalesce(x2."name" IS NOT NULL, false))), false)), false) AS f6,
      count(CASE WHEN coalesce(list_sum(list_transform("payload"."branch"."items", lambda x2: coalesce(len(x2."tags"), 0))), 0) > 0 THEN 1 END) AS r7, coalesce(sum(coalesce(list_sum(list_transform("payload"."branch"."items", lambda x2: coalesce(len(x2."tags"), 0))), 0)), 0) AS e7, coalesce(bool_or(coalesce(list_bool_or(list_transform("payload"."branch"."items", lambda x2: coalesce(x2."tags" IS NOT NULL, false))), false)), false) AS f7,
      count(CASE WHEN coalesce(list_sum(list_transform("payload"."branch"."items", lambda x2: coalesce(len(x2."slots"), 0))), 0) > 0 THEN 1 END) AS r8, coalesce(sum(coalesce(list_sum(list_transform("payload"."branch"."items", lambda x2: coalesce(len(x2."slots"), 0))), 0)), 0) AS e8, coalesce(bool_or(coalesce(list_bool_or(list_transform("payload"."branch"."items", lambda x2: coalesce(x2."slots" IS NOT NULL, false))), false)), false) AS f8,
      count(CASE WHEN CASE WHEN "payload"."level" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r9, coalesce(sum(CASE WHEN "payload"."level" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e9, coalesce(bool_or("payload"."level" IS NOT NULL), false) AS f9,
      count(CASE WHEN CASE WHEN "payload"."legacy"."l1" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r10, coalesce(sum(CASE WHEN "payload"."legacy"."l1" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e10, coalesce(bool_or("payload"."legacy"."l1" IS NOT NULL), false) AS f10,
      count(CASE WHEN CASE WHEN "payload"."legacy"."l2" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r11, coalesce(sum(CASE WHEN "payload"."legacy"."l2" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e11, coalesce(bool_or("payload"."legacy"."l2" IS NOT NULL), false) AS f11,
      count(CASE WHEN CASE WHEN "payload"."legacy"."l3" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r12, coalesce(sum(CASE WHEN "payload"."legacy"."l3" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e12, coalesce(bool_or("payload"."legacy"."l3" IS NOT NULL), false) AS f12,
      count(CASE WHEN CASE WHEN "payload"."deep"."note" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r13, coalesce(sum(CASE WHEN "payload"."deep"."note" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e13, coalesce(bool_or("payload"."deep"."note" IS NOT NULL), false) AS f13,
      count(CASE WHEN coalesce(list_sum(list_transform("payload"."deep"."inner"."entries", lambda x3: CASE WHEN x3."meta"."n" IS NOT NULL THEN 1 ELSE 0 END)), 0) > 0 THEN 1 END) AS r14, coalesce(sum(coalesce(list_sum(list_transform("payload"."deep"."inner"."entries", lambda x3: CASE WHEN x3."meta"."n" IS NOT NULL THEN 1 ELSE 0 END)), 0)), 0) AS e14, coalesce(bool_or(coalesce(list_bool_or(list_transform("payload"."deep"."inner"."entries", lambda x3: coalesce(x3."meta"."n" IS NOT NULL, false))), false)), false) AS f14,
      count(CASE WHEN coalesce(list_sum(list_transform("payload"."deep"."inner"."entries", lambda x3: CASE WHEN x3."meta"."flag" IS NOT NULL THEN 1 ELSE 0 END)), 0) > 0 THEN 1 END) AS r15, coalesce(sum(coalesce(list_sum(list_transform("payload"."deep"."inner"."entries", lambda x3: CASE WHEN x3."meta"."flag" IS NOT NULL THEN 1 ELSE 0 END)), 0)), 0) AS e15, coalesce(bool_or(coalesce(list_bool_or(list_transform("payload"."deep"."inner"."entries", lambda x3: coalesce(x3."meta"."flag" IS NOT NULL, false))), false)), false) AS f15,
      count(CASE WHEN coalesce(list_sum(list_transform("payload"."deep"."inner"."entries", lambda x3: CASE WHEN x3."meta"."tag" IS NOT NULL THEN 1 ELSE 0 END)), 0) > 0 THEN 1 END) AS r16, coalesce(sum(coalesce(list_sum(list_transform("payload"."deep"."inner"."entries", lambda x3: CASE WHEN x3."meta"."tag" IS NOT NULL THEN 1 ELSE 0 END)), 0)), 0) AS e16, coalesce(bool_or(coalesce(list_bool_or(list_transform("payload"."deep"."inner"."entries", lambda x3: coalesce(x3."meta"."tag" IS NOT NULL, false))), false)), false) AS f16,
      count(CASE WHEN coalesce(list_sum(list_transform("payload"."deep"."inner"."entries", lambda x3: coalesce(len(x3."vals"."nums"), 0))), 0) > 0 THEN 1 END) AS r17, coalesce(sum(coalesce(list_sum(list_transform("payload"."deep"."inner"."entries", lambda x3: coalesce(len(x3."vals"."nums"), 0))), 0)), 0) AS e17, coalesce(bool_or(coalesce(list_bool_or(list_transform("payload"."deep"."inner"."entries", lambda x3: coalesce(x3."vals"."nums" IS NOT NULL, false))), false)), false) AS f17,
      count(CASE WHEN CASE WHEN "payload"."attrs" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r18, coalesce(sum(CASE WHEN "payload"."attrs" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e18, coalesce(bool_or("payload"."attrs" IS NOT NULL), false) AS f18,
      count(CASE WHEN CASE WHEN "payload"."ext.ver" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r19, coalesce(sum(CASE WHEN "payload"."ext.ver" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e19, coalesce(bool_or("payload"."ext.ver" IS NOT NULL), false) AS f19,
      count(CASE WHEN coalesce(list_sum(list_transform("segments", lambda x0: CASE WHEN x0."seg_id" IS NOT NULL THEN 1 ELSE 0 END)), 0) > 0 THEN 1 END) AS r20, coalesce(sum(coalesce(list_sum(list_transform("segments", lambda x0: CASE WHEN x0."seg_id" IS NOT NULL THEN 1 ELSE 0 END)), 0)), 0) AS e20, coalesce(bool_or(coalesce(list_bool_or(list_transform("segments", lambda x0: coalesce(x0."seg_id" IS NOT NULL, false))), false)), false) AS f20,
      count(CASE WHEN coalesce(list_sum(list_transform("segments", lambda x0: CASE WHEN x0."score" IS NOT NULL THEN 1 ELSE 0 END)), 0) > 0 THEN 1 END) AS r21, coalesce(sum(coalesce(list_sum(list_transform("segments", lambda x0: CASE WHEN x0."score" IS NOT NULL THEN 1 ELSE 0 END)), 0)), 0) AS e21, coalesce(bool_or(coalesce(list_bool_or(list_transform("segments", lambda x0: coalesce(x0."score" IS NOT NULL, false))), false)), false) AS f21,
      count(CASE WHEN CASE WHEN "log_hour" IS NOT NULL THEN 1 ELSE 0 END > 0 THEN 1 END) AS r22, coalesce(sum(CASE WHEN "log_hour" IS NOT NULL THEN 1 ELSE 0 END), 0) AS e22, coalesce(bool_or("log_hour" IS NOT NULL), false) AS f22
      FROM sparse_records)
