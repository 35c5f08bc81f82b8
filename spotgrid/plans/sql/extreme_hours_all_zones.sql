WITH h AS (SELECT bidding_zone, period_start, period_end, CASE WHEN isnan(price_eur_mwh) THEN NULL ELSE price_eur_mwh END AS p,
       CAST(hour(period_start) AS INTEGER) AS hour,
       CAST(period_start AS DATE) AS date,
       isodow(period_start) >= 6 AS is_weekend
FROM price_history), m AS (SELECT bidding_zone, hour, avg(p) AS mean_price, CAST(sum(CAST(p AS DECIMAL(28, 10))) / count(p) AS DECIMAL(28, 9)) AS exact FROM h GROUP BY 1, 2 HAVING avg(p) IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY bidding_zone ORDER BY exact ASC, hour ASC) AS rc,
                row_number() OVER (PARTITION BY bidding_zone ORDER BY exact DESC, hour ASC) AS rd FROM m)
SELECT bidding_zone, max(hour) FILTER (WHERE rc = 1) AS cheapest_hour, max(mean_price) FILTER (WHERE rc = 1) AS cheapest_mean,
       max(hour) FILTER (WHERE rd = 1) AS dearest_hour, max(mean_price) FILTER (WHERE rd = 1) AS dearest_mean
FROM r GROUP BY bidding_zone
