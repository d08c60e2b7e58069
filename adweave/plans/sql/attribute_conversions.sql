SELECT i.*, c.conversion_type
FROM ad_impressions i
LEFT JOIN conv c
  ON i.bid_req_id = c.bid_req_id
 AND c.conversions_ts_est <= i."timestamp" + INTERVAL 2 MINUTE
