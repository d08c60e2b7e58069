WITH imp_days AS (
  SELECT CAST(ad_impressions_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS impression_rows
  FROM imp GROUP BY ALL
), enriched_days AS (
  SELECT CAST(ad_impressions_ts AT TIME ZONE 'UTC' AS DATE) AS day,
         count(*) AS enriched_rows, count(conversion_type) AS converted_rows,
         count(bid_req_ts_est) AS with_bid_rows
  FROM enriched GROUP BY ALL
), unmatched_days AS (
  SELECT CAST(i.ad_impressions_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS unmatched_bid_impressions
  FROM imp i
  WHERE NOT EXISTS (
    SELECT 1 FROM bids b
    WHERE b.bid_req_id = i.bid_req_id
      AND b.bid_req_ts_est <= i.ad_impressions_ts + INTERVAL 2 MINUTE)
  GROUP BY ALL
)
SELECT i.day, i.impression_rows,
       coalesce(e.enriched_rows, 0) AS enriched_rows,
       coalesce(e.converted_rows, 0) AS converted_rows,
       coalesce(e.with_bid_rows, 0) AS with_bid_rows,
       coalesce(u.unmatched_bid_impressions, 0) AS unmatched_bid_impressions
FROM imp_days i
LEFT JOIN enriched_days e ON i.day IS NOT DISTINCT FROM e.day
LEFT JOIN unmatched_days u ON i.day IS NOT DISTINCT FROM u.day
