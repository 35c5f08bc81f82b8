SELECT count(*) AS rows, min(period_start) AS first_start, max(period_start) AS last_start FROM price_history
