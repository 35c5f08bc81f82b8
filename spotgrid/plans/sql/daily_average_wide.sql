WITH h AS (SELECT bidding_zone, period_start, period_end, CASE WHEN isnan(price_eur_mwh) THEN NULL ELSE price_eur_mwh END AS p,
       CAST(hour(period_start) AS INTEGER) AS hour,
       CAST(period_start AS DATE) AS date,
       isodow(period_start) >= 6 AS is_weekend
FROM price_history) SELECT date, avg(p) FILTER (WHERE bidding_zone = 'LUMA') AS LUMA, avg(p) FILTER (WHERE bidding_zone = 'ORSA') AS ORSA FROM h WHERE bidding_zone IN ('LUMA', 'ORSA') GROUP BY date
