SELECT count(p) AS priced_rows, avg(p) AS mean_bid_price, round(avg(p), 2) AS fill_value
FROM (SELECT CASE WHEN isnan(bid_price) THEN NULL ELSE bid_price END AS p FROM bid_requests)
