SELECT ad_creative_id, user_id, website, ad_format, geo_location, ad_campaign_id, bid_req_id,
       ad_impressions_ts,
       CAST(hour(imp_utc) AS INTEGER) AS hour_of_day,
       CAST(dayofweek(imp_utc) + 1 AS INTEGER) AS day_of_week,
       CAST(month(imp_utc) AS INTEGER) AS month,
       CAST(year(imp_utc) AS INTEGER) AS year,
       string_split(geo_location, '-')[1] AS country,
       string_split(geo_location, '-')[2] AS region,
       string_split(geo_location, '-')[3] AS city
FROM imp
