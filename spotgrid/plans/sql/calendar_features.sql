SELECT bidding_zone, period_start, price_eur_mwh, CAST(hour(period_start) AS INTEGER) AS hour, dayname(period_start) AS weekday, isodow(period_start) >= 6 AS is_weekend FROM price_history
