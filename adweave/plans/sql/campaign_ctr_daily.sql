SELECT {'start': w, 'end': w + INTERVAL 1 DAY} AS "window", ad_campaign_id,
       impressions, conversions,
       CASE WHEN impressions = 0 THEN NULL
            ELSE ((2000 * conversions + impressions) // (2 * impressions)) / 1000 END AS ctr
FROM (
  SELECT time_bucket(INTERVAL 1 DAY, bid_req_ts_est AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS w,
         ad_campaign_id,
         count(DISTINCT user_id) AS impressions,
         count(conversion_type) AS conversions
  FROM enriched
  WHERE bid_req_ts_est IS NOT NULL
  GROUP BY ALL
)
