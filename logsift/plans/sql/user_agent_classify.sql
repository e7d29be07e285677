-- Impressions per media and platform class of the user agent.
WITH r AS (SELECT implog.implog_info.media_id AS media_id,
                  lower(implog.implog_info.rtblog.rtblog_info.BidRequest.user_agent) AS ua FROM imp_clicks)
SELECT media_id,
       CASE WHEN contains(ua, 'iphone') OR contains(ua, 'ipad') OR contains(ua, 'windows phone')
                 OR contains(ua, 'android') THEN 'CatA' ELSE 'Others' END AS demo_cat,
       count(*) AS impressions
FROM r GROUP BY ALL
