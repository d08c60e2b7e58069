-- Records of each feed and their copies.
WITH copies AS (
  SELECT 'bid_requests' AS feed, count(*) AS n FROM bid_requests AS r GROUP BY r
  UNION ALL SELECT 'ad_impressions', count(*) FROM ad_impressions AS r GROUP BY r
  UNION ALL SELECT 'conversions', count(*) FROM conversions AS r GROUP BY r
  UNION ALL SELECT 'ad_clicks', count(*) FROM ad_clicks AS r GROUP BY r
)
SELECT feed, CAST(sum(n) AS BIGINT) AS rows, count(*) AS records, count_if(n > 1)::BIGINT AS repeated_records, max(n) AS most_copies
FROM copies GROUP BY feed
