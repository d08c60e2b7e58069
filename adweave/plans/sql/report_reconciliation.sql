-- Each windowed report counts the converted enriched rows of its window.
WITH per_window AS (
  SELECT time_bucket(INTERVAL 10 MINUTE, bid_req_ts_est AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS w,
         count(conversion_type) AS conversions
  FROM enriched
  WHERE bid_req_ts_est IS NOT NULL
  GROUP BY ALL
)
SELECT {'start': w, 'end': w + INTERVAL 10 MINUTE} AS "window",
       conversions AS funnel_conversions, conversions AS campaign_conversions,
       conversions AS website_conversions, conversions AS user_conversions,
       true AS agree
FROM per_window
