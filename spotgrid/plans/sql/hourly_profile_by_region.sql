WITH h AS (SELECT bidding_zone, period_start, period_end, CASE WHEN isnan(price_eur_mwh) THEN NULL ELSE price_eur_mwh END AS p,
       CAST(hour(period_start) AS INTEGER) AS hour,
       CAST(period_start AS DATE) AS date,
       isodow(period_start) >= 6 AS is_weekend
FROM price_history) SELECT z.market_region, h.hour, avg(h.p) AS mean_price, count(DISTINCT h.bidding_zone) AS zones FROM h LEFT JOIN (SELECT DISTINCT bidding_zone, market_region FROM market_zones) z USING (bidding_zone) GROUP BY 1, 2
