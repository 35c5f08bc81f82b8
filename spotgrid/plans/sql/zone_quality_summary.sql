SELECT bidding_zone, count(*) AS rows, count(*) FILTER (WHERE price_eur_mwh IS NULL OR isnan(price_eur_mwh)) AS missing_prices, count(*) FILTER (WHERE price_eur_mwh < 0) AS negative_prices, count(*) FILTER (WHERE date_diff('minute', period_start, period_end) = 60) AS hourly_rows, min(period_start) AS first_start, max(period_start) AS last_start, bidding_zone IN (SELECT bidding_zone FROM market_zones) AS registered FROM price_history GROUP BY bidding_zone
