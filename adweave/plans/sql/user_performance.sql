SELECT {'start': w, 'end': w + INTERVAL 10 MINUTE} AS "window", user_id,
       impressions, conversions,
       CASE WHEN impressions = 0 THEN NULL
            ELSE ((2000 * conversions + impressions) // (2 * impressions)) / 1000 END AS ctr,
       current_timestamp AS updated_ts
FROM (
  SELECT time_bucket(INTERVAL 10 MINUTE, bid_req_ts_est AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS w,
         user_id,
         count(DISTINCT user_id) AS impressions,
         count(conversion_type) AS conversions
  FROM enriched
  WHERE bid_req_ts_est IS NOT NULL
  GROUP BY ALL
)
