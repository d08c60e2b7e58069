-- Reach and results at every level of day, campaign and ad format.
WITH prices AS (
  SELECT bid_req_id,
         coalesce(CASE WHEN isnan(bid_price) THEN NULL ELSE bid_price END,
                  (SELECT round(avg(bid_price), 2) FROM bid_requests WHERE NOT isnan(bid_price))) AS price
  FROM bid_requests
  QUALIFY row_number() OVER (PARTITION BY bid_req_id ORDER BY event_timestamp DESC NULLS LAST, price DESC NULLS LAST) = 1
), seen AS (
  SELECT CAST(i."timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, i.ad_campaign_id, i.ad_format, i.user_id, i.bid_req_id, p.price,
         i.bid_req_id IN (SELECT bid_req_id FROM ad_clicks WHERE bid_req_id IS NOT NULL) AS was_clicked,
         EXISTS (SELECT 1 FROM conversions c WHERE c.bid_req_id = i.bid_req_id AND c.conversion_type IS NOT NULL
                 AND c.event_timestamp <= i."timestamp" + INTERVAL 2 MINUTE) AS was_converted
  FROM ad_impressions i LEFT JOIN prices p ON p.bid_req_id = i.bid_req_id
)
SELECT concat_ws(',', CASE WHEN grouping(day) = 0 THEN 'day' END,
                 CASE WHEN grouping(ad_campaign_id) = 0 THEN 'ad_campaign_id' END,
                 CASE WHEN grouping(ad_format) = 0 THEN 'ad_format' END) AS level,
       day, ad_campaign_id, ad_format,
       count(DISTINCT user_id) AS users, count(DISTINCT bid_req_id) AS auctions,
       count(DISTINCT CASE WHEN was_clicked THEN bid_req_id END) AS clicked,
       count(DISTINCT CASE WHEN was_converted THEN bid_req_id END) AS converted,
       coalesce(list_sum(list_transform(list(DISTINCT {'auction': bid_req_id, 'price': price}), lambda x: x.price)), 0) AS spend
FROM seen GROUP BY CUBE (day, ad_campaign_id, ad_format)
