SELECT day_of_week, hour_of_day, count(*) AS enriched_rows,
       count(conversion_type) AS conversions, count(bid_req_ts_est) AS with_bid_rows
FROM enriched
GROUP BY day_of_week, hour_of_day
