-- Cleaned feeds and the enriched impression relation, in DuckDB SQL over
-- views named ad_impressions, conversions and bid_requests.
-- Times are compared as instants; calendar parts are taken in UTC.
WITH imp AS (
  SELECT ad_creative_id, user_id, website, ad_format,
         coalesce(geo_location, 'Unknown') AS geo_location,
         ad_campaign_id, bid_req_id,
         "timestamp" AS ad_impressions_ts,
         "timestamp" AT TIME ZONE 'UTC' AS imp_utc
  FROM ad_impressions
), conv AS (
  SELECT user_id, ad_campaign_id, conversion_type,
         event_timestamp AS conversions_ts_est, bid_req_id
  FROM conversions
  WHERE conversion_type IS NOT NULL
), price_fill AS (
  SELECT round(avg(CASE WHEN isnan(bid_price) THEN NULL ELSE bid_price END), 2) AS fill
  FROM bid_requests
), bids AS (
  SELECT bid_req_id, user_id, user_age, user_gender, user_interests, user_location,
         coalesce(CASE WHEN isnan(bid_price) THEN NULL ELSE bid_price END,
                  (SELECT fill FROM price_fill)) AS bid_price,
         device_type, coalesce(browser, 'NA') AS browser, application, ad_campaign_id,
         event_timestamp AS bid_req_ts_est
  FROM bid_requests
), enriched AS (
  SELECT imp.ad_creative_id, imp.user_id, imp.website, imp.ad_format, imp.geo_location,
         imp.ad_campaign_id, imp.bid_req_id, imp.ad_impressions_ts,
         CAST(hour(imp.imp_utc) AS INTEGER) AS hour_of_day,
         CAST(dayofweek(imp.imp_utc) + 1 AS INTEGER) AS day_of_week,
         CAST(month(imp.imp_utc) AS INTEGER) AS month,
         CAST(year(imp.imp_utc) AS INTEGER) AS year,
         string_split(imp.geo_location, '-')[1] AS country,
         string_split(imp.geo_location, '-')[2] AS region,
         string_split(imp.geo_location, '-')[3] AS city,
         conv.conversion_type,
         bids.user_age, bids.user_gender, bids.user_interests, bids.user_location,
         bids.bid_price, bids.device_type, bids.browser, bids.application,
         bids.bid_req_ts_est
  FROM imp
  LEFT JOIN conv
    ON imp.bid_req_id = conv.bid_req_id
   AND conv.conversions_ts_est <= imp.ad_impressions_ts + INTERVAL 2 MINUTE
  LEFT JOIN bids
    ON imp.bid_req_id = bids.bid_req_id
   AND bids.bid_req_ts_est <= imp.ad_impressions_ts + INTERVAL 2 MINUTE
)
