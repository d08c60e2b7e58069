-- Impression-conversion pairs on the same auction per whole minute of lag.
SELECT CAST(floor((epoch_us(c.event_timestamp) - epoch_us(i."timestamp")) / 60000000) AS BIGINT) AS lag_minute,
       count(*) AS pairs
FROM ad_impressions i
JOIN conversions c ON i.bid_req_id = c.bid_req_id
WHERE i."timestamp" IS NOT NULL AND c.event_timestamp IS NOT NULL AND c.conversion_type IS NOT NULL
GROUP BY ALL
