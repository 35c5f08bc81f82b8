WITH h AS (SELECT bidding_zone, period_start, period_end, CASE WHEN isnan(price_eur_mwh) THEN NULL ELSE price_eur_mwh END AS p,
       CAST(hour(period_start) AS INTEGER) AS hour,
       CAST(period_start AS DATE) AS date,
       isodow(period_start) >= 6 AS is_weekend
FROM price_history), pr AS (SELECT period_start, max(p) FILTER (WHERE bidding_zone = 'LUMA') AS price_a, max(p) FILTER (WHERE bidding_zone = 'ORSA') AS price_b FROM h WHERE bidding_zone IN ('LUMA', 'ORSA') GROUP BY period_start),
pair AS (SELECT period_start, price_a, price_b, abs(price_a - price_b) AS price_diff FROM pr WHERE price_a IS NOT NULL OR price_b IS NOT NULL), d AS (SELECT period_start, price_diff, lag(period_start) OVER (ORDER BY period_start) AS prev FROM pair WHERE price_diff > 10.0),
g AS (SELECT *, sum(CASE WHEN prev = period_start - INTERVAL 15 MINUTE THEN 0 ELSE 1 END) OVER (ORDER BY period_start) AS grp FROM d)
SELECT min(period_start) AS episode_start, max(period_start) + INTERVAL 15 MINUTE AS episode_end, count(*) AS intervals, max(price_diff) AS max_diff, avg(price_diff) AS mean_diff FROM g GROUP BY grp
