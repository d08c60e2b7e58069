-- Users that two campaigns share.
WITH seen AS (
  SELECT DISTINCT ad_campaign_id AS campaign, user_id FROM ad_impressions
  WHERE ad_campaign_id IS NOT NULL AND user_id IS NOT NULL
), sizes AS (
  SELECT campaign, count(*) AS users FROM seen GROUP BY campaign
), pairs AS (
  SELECT a.campaign AS campaign_a, b.campaign AS campaign_b, count(*) AS shared_users
  FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.campaign < b.campaign GROUP BY ALL
)
SELECT campaign_a, campaign_b, a.users AS users_a, b.users AS users_b, shared_users,
       shared_users / (a.users + b.users - shared_users) AS overlap
FROM pairs JOIN sizes a ON campaign_a = a.campaign JOIN sizes b ON campaign_b = b.campaign
