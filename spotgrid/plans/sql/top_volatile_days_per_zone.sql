WITH h AS (SELECT bidding_zone, period_start, period_end, CASE WHEN isnan(price_eur_mwh) THEN NULL ELSE price_eur_mwh END AS p,
       CAST(hour(period_start) AS INTEGER) AS hour,
       CAST(period_start AS DATE) AS date,
       isodow(period_start) >= 6 AS is_weekend
FROM price_history), d AS (SELECT bidding_zone, date, min(p) AS day_min, max(p) AS day_max, max(p) - min(p) AS day_range FROM h GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY bidding_zone ORDER BY day_range DESC NULLS LAST, date) AS INTEGER) AS rank FROM d)
SELECT bidding_zone, rank, date, day_min, day_max, day_range FROM r WHERE rank <= 10
