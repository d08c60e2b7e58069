-- Click rate of the n-th auction that showed a campaign to a user.
WITH shown AS (
  SELECT user_id, ad_campaign_id, bid_req_id, min("timestamp") AS shown_at
  FROM ad_impressions
  WHERE user_id IS NOT NULL AND ad_campaign_id IS NOT NULL AND bid_req_id IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY ALL
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, ad_campaign_id ORDER BY shown_at, bid_req_id) AS exposure,
         bid_req_id IN (SELECT bid_req_id FROM ad_clicks WHERE bid_req_id IS NOT NULL) AS was_clicked
  FROM shown
)
SELECT ad_campaign_id, exposure, count(*) AS users, count(*) FILTER (was_clicked) AS clicked,
       floor(count(*) FILTER (was_clicked) * 1000.0 / count(*) + 0.5) / 1000 AS click_rate
FROM numbered GROUP BY ALL
