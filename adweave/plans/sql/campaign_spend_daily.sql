-- Won auctions at the price of their latest bid, per day and campaign of that bid.
WITH filled AS (
  SELECT bid_req_id, ad_campaign_id, event_timestamp,
         coalesce(CASE WHEN isnan(bid_price) THEN NULL ELSE bid_price END,
                  (SELECT round(avg(bid_price), 2) FROM bid_requests WHERE NOT isnan(bid_price))) AS price
  FROM bid_requests
), latest AS (
  SELECT * FROM filled
  WHERE bid_req_id IN (SELECT bid_req_id FROM ad_impressions)
  QUALIFY row_number() OVER (PARTITION BY bid_req_id ORDER BY event_timestamp DESC NULLS LAST,
                             price DESC NULLS LAST, ad_campaign_id DESC NULLS LAST) = 1
)
SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, ad_campaign_id, count(*) AS won_auctions,
       sum(price) AS spend, sum(price) / count(*) AS mean_price
FROM latest GROUP BY ALL
