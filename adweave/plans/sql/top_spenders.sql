-- The 100 highest-spending (window, user) pairs, fully ordered.
WITH spend AS (
  SELECT time_bucket(INTERVAL 10 MINUTE, bid_req_ts_est AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS w,
         user_id, avg(bid_price) AS avg_spent
  FROM bids
  WHERE bid_req_ts_est IS NOT NULL
  GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY avg_spent DESC NULLS LAST, w ASC, user_id ASC NULLS LAST) AS INTEGER) AS rank,
       w AS window_start, w + INTERVAL 10 MINUTE AS window_end, user_id, avg_spent,
       CASE WHEN avg_spent < 0.4 THEN 'low' WHEN avg_spent >= 0.7 THEN 'high' ELSE 'moderate' END
         AS avg_spent_threshold
FROM spend
ORDER BY rank
LIMIT 100
