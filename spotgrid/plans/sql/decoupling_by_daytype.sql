WITH h AS (SELECT bidding_zone, period_start, period_end, CASE WHEN isnan(price_eur_mwh) THEN NULL ELSE price_eur_mwh END AS p,
       CAST(hour(period_start) AS INTEGER) AS hour,
       CAST(period_start AS DATE) AS date,
       isodow(period_start) >= 6 AS is_weekend
FROM price_history), pr AS (SELECT period_start, max(p) FILTER (WHERE bidding_zone = 'LUMA') AS price_a, max(p) FILTER (WHERE bidding_zone = 'ORSA') AS price_b FROM h WHERE bidding_zone IN ('LUMA', 'ORSA') GROUP BY period_start),
pair AS (SELECT period_start, price_a, price_b, abs(price_a - price_b) AS price_diff FROM pr WHERE price_a IS NOT NULL OR price_b IS NOT NULL) SELECT CASE WHEN isodow(period_start) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS day_type, count(*) FILTER (WHERE price_diff > 10.0) AS decoupled_intervals, count(*) AS total_intervals, (count(*) FILTER (WHERE price_diff > 10.0)) * 100.0 / count(*) AS pct_decoupled FROM pair GROUP BY 1
