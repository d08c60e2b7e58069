-- Conversions shared equally among the ads of the campaign that their user saw in the week before.
WITH ads AS (
  SELECT row_number() OVER () AS ad, * FROM (SELECT DISTINCT * FROM ad_impressions)
), sales AS (
  SELECT row_number() OVER () AS sale, * FROM (SELECT DISTINCT * FROM conversions WHERE conversion_type IS NOT NULL)
), touches AS (
  SELECT ad, sale, ads.ad_campaign_id, ad_creative_id, 1.0::DOUBLE / count(*) OVER (PARTITION BY sale) AS share
  FROM ads JOIN sales ON ads.user_id = sales.user_id AND ads.ad_campaign_id = sales.ad_campaign_id
   AND ads."timestamp" BETWEEN sales.event_timestamp - INTERVAL 7 DAY AND sales.event_timestamp
)
SELECT ad_campaign_id, ad_creative_id, count(DISTINCT ad) AS touching_impressions, sum(share) AS credit
FROM touches GROUP BY ALL
