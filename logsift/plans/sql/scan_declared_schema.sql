-- The declared nested subset of the conversion log; the absent os field is NULL.
SELECT record_id, implog.implog_info.media_id AS media_id,
       implog.implog_info.rtblog.rtblog_info.BidRequest.mobile.is_app AS is_app,
       implog.implog_info.rtblog.rtblog_info.BidRequest.mobile.app_id AS app_id,
       CAST(NULL AS VARCHAR) AS os,
       CAST(len(convloglist_from_click) AS INTEGER) AS n_conv,
       list_sum(list_transform(list_filter(convloglist_from_click, lambda c: c.value IS NOT NULL),
                               lambda c: CAST(c.value AS DOUBLE))) AS value_sum
FROM imp_conversions
