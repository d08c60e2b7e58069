-- Auctions shown and clicked per day and campaign of the impression.
WITH shown AS (
  SELECT DISTINCT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, ad_campaign_id, bid_req_id FROM ad_impressions
), clicked AS (
  SELECT bid_req_id, count(*) AS clicks FROM ad_clicks GROUP BY bid_req_id
)
SELECT day, ad_campaign_id, count(shown.bid_req_id) AS shown_auctions, count(clicks) AS clicked_auctions,
       CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
       CASE WHEN count(shown.bid_req_id) > 0
            THEN ((2000 * count(clicks) + count(shown.bid_req_id)) // (2 * count(shown.bid_req_id))) / 1000 END AS click_through_rate
FROM shown LEFT JOIN clicked ON shown.bid_req_id = clicked.bid_req_id GROUP BY ALL
