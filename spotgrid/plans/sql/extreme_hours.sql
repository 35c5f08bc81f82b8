WITH h AS (SELECT bidding_zone, period_start, period_end, CASE WHEN isnan(price_eur_mwh) THEN NULL ELSE price_eur_mwh END AS p,
       CAST(hour(period_start) AS INTEGER) AS hour,
       CAST(period_start AS DATE) AS date,
       isodow(period_start) >= 6 AS is_weekend
FROM price_history), m AS (SELECT hour, avg(p) AS mean_price, CAST(sum(CAST(p AS DECIMAL(28, 10))) / count(p) AS DECIMAL(28, 9)) AS exact FROM h WHERE bidding_zone = 'LUMA' GROUP BY hour HAVING avg(p) IS NOT NULL),
c AS (SELECT hour, mean_price FROM m ORDER BY exact ASC, hour ASC LIMIT 1),
d AS (SELECT hour, mean_price FROM m ORDER BY exact DESC, hour ASC LIMIT 1)
SELECT c.hour AS cheapest_hour, c.mean_price AS cheapest_mean, d.hour AS dearest_hour, d.mean_price AS dearest_mean
FROM (SELECT 1 AS one) o LEFT JOIN c ON true LEFT JOIN d ON true
