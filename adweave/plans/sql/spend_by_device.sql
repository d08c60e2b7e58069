SELECT {'start': w, 'end': w + INTERVAL 10 MINUTE} AS "window", device_type, browser, bids, avg_bid_price
FROM (
  SELECT time_bucket(INTERVAL 10 MINUTE, bid_req_ts_est AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS w,
         device_type, browser, count(*) AS bids, avg(bid_price) AS avg_bid_price
  FROM bids
  WHERE bid_req_ts_est IS NOT NULL
  GROUP BY ALL
)
