WITH h AS (SELECT bidding_zone, period_start, period_end, CASE WHEN isnan(price_eur_mwh) THEN NULL ELSE price_eur_mwh END AS p,
       CAST(hour(period_start) AS INTEGER) AS hour,
       CAST(period_start AS DATE) AS date,
       isodow(period_start) >= 6 AS is_weekend
FROM price_history), d AS (SELECT date, avg(p) AS m FROM h WHERE bidding_zone = 'LUMA' GROUP BY date HAVING avg(p) IS NOT NULL),
r AS (SELECT m, row_number() OVER (ORDER BY date) AS a, row_number() OVER (ORDER BY date DESC) AS b FROM d),
s AS (SELECT avg(m) FILTER (WHERE a <= 7) AS first_mean, avg(m) FILTER (WHERE b <= 7) AS last_mean FROM r)
SELECT first_mean, last_mean, CASE WHEN first_mean = 0 THEN NULL ELSE (last_mean - first_mean) / first_mean * 100 END AS pct_change FROM s
