SELECT i.*, b.user_age, b.user_gender, b.user_interests, b.user_location, b.bid_price,
       b.device_type, b.browser, b.application, b.bid_req_ts_est
FROM ad_impressions i
LEFT JOIN bids b
  ON i.bid_req_id = b.bid_req_id
 AND b.bid_req_ts_est <= i."timestamp" + INTERVAL 2 MINUTE
