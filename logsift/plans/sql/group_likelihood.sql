-- Tag groups per file hour with placeholder measures, scored by binomial LL and LLR.
-- Timestamps are returned as UTC wall-clock time.
WITH result AS (
  WITH urls AS (SELECT DISTINCT implog.implog_info.rtblog.rtblog_info.BidRequest.url AS url FROM imp_clicks WHERE implog.implog_info.rtblog.rtblog_info.BidRequest.url IS NOT NULL),
  parts AS (
    SELECT url, regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1) AS auth,
           regexp_full_match(url, '^[A-Za-z][A-Za-z0-9+.\-]*://.*') AS has_auth,
           regexp_full_match(url, '^[A-Za-z][A-Za-z0-9+.\-]*:.+') AS has_scheme,
           regexp_matches(url, '[\x00-\x20"<>\\^`{|}\x7f]')
             OR regexp_matches(regexp_replace(url, '%[0-9A-Fa-f]{2}', '', 'g'), '%')
             OR length(url) - length(replace(url, '#', '')) > 1 AS illegal
    FROM urls
  ),
  hostport AS (
    SELECT url, has_auth, has_scheme, illegal,
           CASE WHEN contains(auth, '@') THEN substr(auth, strpos(auth, '@') + 1) ELSE auth END AS hp,
           CASE WHEN contains(auth, '@') THEN substr(auth, 1, strpos(auth, '@') - 1) END AS ui
    FROM parts
  ),
  hostparts AS (
    SELECT url, has_auth, has_scheme, illegal, ui,
           CASE WHEN starts_with(hp, '[') THEN regexp_extract(hp, '^(\[[0-9A-Fa-f:.]+\])', 1)
                ELSE regexp_extract(hp, '^([^:]*)', 1) END AS h,
           CASE WHEN starts_with(hp, '[') THEN regexp_extract(hp, '^\[[^\]]*\](.*)$', 1)
                ELSE regexp_extract(hp, '^[^:]*(:.*)?$', 1) END AS port
    FROM hostport
  ),
  hosts AS (
    SELECT url, CASE
      WHEN NOT has_scheme OR illegal OR NOT has_auth OR h = '' THEN NULL
      WHEN ui IS NOT NULL AND NOT regexp_full_match(ui, '[A-Za-z0-9\-_.!~*''();:&=+$,%]*') THEN NULL
      WHEN port <> '' AND NOT regexp_full_match(port, ':[0-9]*') THEN NULL
      WHEN starts_with(h, '[') THEN h
      WHEN regexp_full_match(h, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}') THEN h
      WHEN NOT regexp_full_match(h, '[A-Za-z0-9]([A-Za-z0-9\-]*[A-Za-z0-9])?(\.[A-Za-z0-9]([A-Za-z0-9\-]*[A-Za-z0-9])?)*\.?') THEN NULL
      WHEN contains(rtrim(h, '.'), '.') AND NOT regexp_full_match(regexp_extract(rtrim(h, '.'), '([^.]*)$', 1), '[A-Za-z].*') THEN NULL
      ELSE h END AS host
    FROM hostparts
  ),
  tagged AS (
    SELECT c.log_hour,
           CASE WHEN coalesce(len(list_filter(c.clickloglist, lambda x: x.is_valid)), 0) > 0 THEN 1 ELSE 0 END AS is_vldclk,
           CAST(c.implog.implog_info.cost_per_mille AS DOUBLE) / 1000.0 AS cost,
           [ 'advid:' || c.implog.implog_info.advertiser_id,
             'mediaid:' || CAST(c.implog.implog_info.media_id AS VARCHAR),
             'domain:' || hs.host,
             'cost_bin:' || CAST(CASE WHEN CAST(c.implog.implog_info.cost_per_mille AS DOUBLE) / 1000.0 > 0
                                      THEN CAST(floor(log10(CAST(c.implog.implog_info.cost_per_mille AS DOUBLE) / 1000.0)) AS INTEGER) END AS VARCHAR),
             'appid:' || c.implog.implog_info.rtblog.rtblog_info.BidRequest.mobile.app_id,
             'isapp:' || CASE WHEN c.implog.implog_info.rtblog.rtblog_info.BidRequest.mobile.is_app THEN 'app'
                              WHEN NOT c.implog.implog_info.rtblog.rtblog_info.BidRequest.mobile.is_app THEN 'mobileweb'
                              ELSE 'null' END ] AS groups
    FROM imp_clicks c LEFT JOIN hosts hs ON c.implog.implog_info.rtblog.rtblog_info.BidRequest.url = hs.url
    WHERE c.implog.implog_info.media_id IN (1, 3, 5, 7, 9) AND length(c.implog.implog_info.advertiser_id) > 0
  ),
  slots AS (SELECT log_hour, is_vldclk, cost, unnest(groups) AS "group" FROM tagged),
  totals AS (
    SELECT log_hour, "group", CAST(count(*) * 12345 AS BIGINT) AS Nimp, CAST(count(*) AS DOUBLE) * 0.123 AS sumPred,
           CAST(sum(is_vldclk) AS BIGINT) AS sumLabel, CAST(count(*) AS DOUBLE) * 1.111 AS sumlogloss, sum(cost) AS sumCost
    FROM slots GROUP BY ALL
  ),
  scored AS (
    SELECT *, sumLabel AS k, Nimp AS n, greatest(sumPred / Nimp, 1e-15) AS lo, least(sumPred / Nimp, 1 - 1e-15) AS hi
    FROM totals
  )
  SELECT log_hour, "group", Nimp, sumPred, sumLabel, sumlogloss, sumCost,
         (CASE WHEN k > 0 THEN k * ln(lo) ELSE 0 END) + (CASE WHEN n > k THEN (n - k) * ln(1 - hi) ELSE 0 END)
           + (CASE WHEN k > 0 AND k < n THEN lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) ELSE 0 END) AS loglikelihood,
         (CASE WHEN k > 0 THEN k * ln(lo) ELSE 0 END) + (CASE WHEN n > k THEN (n - k) * ln(1 - hi) ELSE 0 END)
           - (CASE WHEN k > 0 AND k < n THEN k * ln(k / n) + (n - k) * ln(1 - k / n) ELSE 0 END) AS loglikelihoodratio
  FROM scored
)
SELECT timezone('UTC', "log_hour") AS "log_hour", "group", "Nimp", "sumPred", "sumLabel", "sumlogloss", "sumCost", "loglikelihood", "loglikelihoodratio"
FROM result
