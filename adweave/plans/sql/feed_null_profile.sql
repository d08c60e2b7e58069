WITH counts AS (
  SELECT 'Ad Impressions' AS feed, "column", nulls FROM (
    UNPIVOT (SELECT count_if(ad_creative_id IS NULL) AS ad_creative_id, count_if(user_id IS NULL) AS user_id,
                    count_if(website IS NULL) AS website, count_if(ad_format IS NULL) AS ad_format,
                    count_if(geo_location IS NULL) AS geo_location, count_if(ad_campaign_id IS NULL) AS ad_campaign_id,
                    count_if("timestamp" IS NULL) AS "timestamp", count_if(bid_req_id IS NULL) AS bid_req_id
             FROM ad_impressions)
    ON COLUMNS(*) INTO NAME "column" VALUE nulls)
  UNION ALL
  SELECT 'Clicks and Conversions', "column", nulls FROM (
    UNPIVOT (SELECT count_if(user_id IS NULL) AS user_id, count_if(ad_campaign_id IS NULL) AS ad_campaign_id,
                    count_if(conversion_type IS NULL) AS conversion_type,
                    count_if(event_timestamp IS NULL) AS event_timestamp, count_if(bid_req_id IS NULL) AS bid_req_id
             FROM conversions)
    ON COLUMNS(*) INTO NAME "column" VALUE nulls)
  UNION ALL
  SELECT 'Bidding Request', "column", nulls FROM (
    UNPIVOT (SELECT count_if(bid_req_id IS NULL) AS bid_req_id, count_if(user_id IS NULL) AS user_id,
                    count_if(user_age IS NULL) AS user_age, count_if(user_gender IS NULL) AS user_gender,
                    count_if(user_interests IS NULL) AS user_interests, count_if(user_location IS NULL) AS user_location,
                    count_if(bid_price IS NULL) AS bid_price, count_if(device_type IS NULL) AS device_type,
                    count_if(browser IS NULL) AS browser, count_if(application IS NULL) AS application,
                    count_if(ad_campaign_id IS NULL) AS ad_campaign_id, count_if(event_timestamp IS NULL) AS event_timestamp
             FROM bid_requests)
    ON COLUMNS(*) INTO NAME "column" VALUE nulls)
)
SELECT feed, "column", CAST(nulls AS BIGINT) AS nulls FROM counts WHERE nulls > 0
