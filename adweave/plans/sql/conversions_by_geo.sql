SELECT country, region, count(*) AS enriched_rows, count(conversion_type) AS conversions,
       count(DISTINCT user_id) AS users,
       ((2000 * count(conversion_type) + count(*)) // (2 * count(*))) / 1000 AS conversion_share
FROM enriched
GROUP BY country, region
