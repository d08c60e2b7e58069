-- Horizon of 24 hours after the impression.
SELECT i.*, c.conversion_type, c.conversions_ts_est AS conversion_ts
FROM ad_impressions i
LEFT JOIN conv c
  ON i.bid_req_id = c.bid_req_id
 AND c.conversions_ts_est >= i."timestamp"
 AND c.conversions_ts_est <= i."timestamp" + INTERVAL 24 HOUR
