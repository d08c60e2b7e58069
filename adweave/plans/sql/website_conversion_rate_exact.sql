SELECT {'start': w, 'end': w + INTERVAL 10 MINUTE} AS "window", website, conversion_type,
       conversions, unique_users,
       CASE WHEN unique_users = 0 THEN NULL
            ELSE ((2000 * conversions + unique_users) // (2 * unique_users)) / 1000 END AS conversion_rate,
       current_timestamp AS updated_ts
FROM (
  SELECT time_bucket(INTERVAL 10 MINUTE, bid_req_ts_est AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS w,
         website, conversion_type,
         count(conversion_type) AS conversions,
         count(DISTINCT user_id) AS unique_users
  FROM enriched
  WHERE bid_req_ts_est IS NOT NULL
  GROUP BY ALL
)
