SELECT {'start': w, 'end': w + INTERVAL 10 MINUTE} AS "window", user_id, avg_spent,
       CASE WHEN avg_spent < 0.4 THEN 'low' WHEN avg_spent >= 0.7 THEN 'high' ELSE 'moderate' END
         AS avg_spent_threshold,
       current_timestamp AS updated_ts
FROM (
  SELECT time_bucket(INTERVAL 10 MINUTE, bid_req_ts_est AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS w,
         user_id, avg(bid_price) AS avg_spent
  FROM bids
  WHERE bid_req_ts_est IS NOT NULL
  GROUP BY ALL
)
