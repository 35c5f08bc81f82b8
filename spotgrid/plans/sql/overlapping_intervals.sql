WITH r AS (SELECT bidding_zone, period_start, period_end, lead(period_start) OVER (PARTITION BY bidding_zone ORDER BY period_start) AS next_start FROM price_history)
SELECT * FROM r WHERE period_end > next_start
