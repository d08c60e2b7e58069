-- Lists are compared as multisets; element order is not part of the result.
SELECT {'start': w, 'end': w + INTERVAL 10 MINUTE} AS "window", user_id,
       ad_campaign_list, conversion_type_list, current_timestamp AS updated_ts
FROM (
  SELECT time_bucket(INTERVAL 10 MINUTE, bid_req_ts_est AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS w,
         user_id,
         coalesce(list(ad_campaign_id ORDER BY ad_campaign_id) FILTER (WHERE ad_campaign_id IS NOT NULL), []) AS ad_campaign_list,
         list(conversion_type ORDER BY conversion_type) AS conversion_type_list
  FROM enriched
  WHERE bid_req_ts_est IS NOT NULL AND conversion_type IS NOT NULL
  GROUP BY ALL
)
