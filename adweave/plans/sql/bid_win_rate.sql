-- Auctions bid and won per UTC day and campaign of the bid.
SELECT CAST(b.event_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, b.ad_campaign_id,
       count(DISTINCT b.bid_req_id) AS auctions,
       count(DISTINCT CASE WHEN w.bid_req_id IS NOT NULL THEN b.bid_req_id END) AS won_auctions,
       ((2000 * count(DISTINCT CASE WHEN w.bid_req_id IS NOT NULL THEN b.bid_req_id END)
         + count(DISTINCT b.bid_req_id)) // (2 * count(DISTINCT b.bid_req_id))) / 1000 AS win_rate
FROM bid_requests b
LEFT JOIN (SELECT DISTINCT bid_req_id FROM ad_impressions WHERE bid_req_id IS NOT NULL) w
  ON b.bid_req_id = w.bid_req_id
WHERE b.bid_req_id IS NOT NULL AND b.event_timestamp IS NOT NULL
GROUP BY ALL
