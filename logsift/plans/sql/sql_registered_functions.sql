-- Per media and platform class: rows, rows with a valid click, and binomial LL and LLR at p = 0.05.
WITH r AS (SELECT implog.implog_info.media_id AS media_id,
                  lower(implog.implog_info.rtblog.rtblog_info.BidRequest.user_agent) AS ua,
                  coalesce(len(list_filter(clickloglist, lambda c: c.is_valid)), 0) > 0 AS clicked
           FROM imp_clicks),
g AS (SELECT media_id,
             CASE WHEN contains(ua, 'iphone') OR contains(ua, 'ipad') OR contains(ua, 'windows phone')
                       OR contains(ua, 'android') THEN 'CatA' ELSE 'Others' END AS demo_cat,
             count(*) AS n, count(CASE WHEN clicked THEN 1 END) AS k
      FROM r GROUP BY ALL)
SELECT media_id, demo_cat, n, k,
       (CASE WHEN k > 0 THEN k * ln(0.05) ELSE 0 END) + (CASE WHEN n > k THEN (n - k) * ln(1 - 0.05) ELSE 0 END)
       + (CASE WHEN k > 0 AND k < n THEN lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) ELSE 0 END) AS loglikelihood,
       (CASE WHEN k > 0 THEN k * ln(0.05) ELSE 0 END) + (CASE WHEN n > k THEN (n - k) * ln(1 - 0.05) ELSE 0 END)
       - (CASE WHEN k > 0 AND k < n THEN k * ln(k / n) + (n - k) * ln(1 - k / n) ELSE 0 END) AS loglikelihoodratio
FROM g
