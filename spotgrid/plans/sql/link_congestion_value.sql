WITH s AS (SELECT *, unnest(generate_series(time_bucket(INTERVAL 15 MINUTE, period_start), period_end, INTERVAL 15 MINUTE)) AS quarter
FROM price_history),
q AS (SELECT bidding_zone, quarter, price_eur_mwh AS p FROM s WHERE quarter >= period_start AND quarter < period_end
QUALIFY row_number() OVER (PARTITION BY bidding_zone, quarter ORDER BY period_start DESC) = 1)
SELECT link_id, zone_a, zone_b, CAST(date_trunc('month', a.quarter) AS DATE) AS month, count(*) AS priced_quarters,
       count(*) FILTER (WHERE a.p - b.p > 10.0) AS a_dearer, count(*) FILTER (WHERE b.p - a.p > 10.0) AS b_dearer,
       sum(abs(a.p - b.p) * capacity_mw * 0.25) AS value_eur
FROM zone_links JOIN q a ON a.bidding_zone = zone_a JOIN q b ON b.bidding_zone = zone_b AND b.quarter = a.quarter
WHERE a.p IS NOT NULL AND b.p IS NOT NULL AND NOT isnan(a.p) AND NOT isnan(b.p)
GROUP BY link_id, zone_a, zone_b, capacity_mw, date_trunc('month', a.quarter)
