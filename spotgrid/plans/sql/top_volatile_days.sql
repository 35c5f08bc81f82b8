WITH h AS (SELECT bidding_zone, period_start, period_end, CASE WHEN isnan(price_eur_mwh) THEN NULL ELSE price_eur_mwh END AS p,
       CAST(hour(period_start) AS INTEGER) AS hour,
       CAST(period_start AS DATE) AS date,
       isodow(period_start) >= 6 AS is_weekend
FROM price_history), d AS (SELECT date, min(p) AS day_min, max(p) AS day_max, max(p) - min(p) AS day_range FROM h WHERE bidding_zone = 'LUMA' GROUP BY date)
SELECT CAST(row_number() OVER (ORDER BY day_range DESC NULLS LAST, date) AS INTEGER) AS rank, date, day_min, day_max, day_range FROM d ORDER BY rank LIMIT 10
