WITH h AS (SELECT bidding_zone, period_start, period_end, CASE WHEN isnan(price_eur_mwh) THEN NULL ELSE price_eur_mwh END AS p,
       CAST(hour(period_start) AS INTEGER) AS hour,
       CAST(period_start AS DATE) AS date,
       isodow(period_start) >= 6 AS is_weekend
FROM price_history),
pairs AS (SELECT DISTINCT least(zone_a, zone_b) AS zone_lo, greatest(zone_a, zone_b) AS zone_hi FROM zone_links WHERE zone_a <> zone_b),
pr AS (SELECT pairs.zone_lo, pairs.zone_hi, h.period_start, max(h.p) FILTER (WHERE h.bidding_zone = pairs.zone_lo) AS price_a, max(h.p) FILTER (WHERE h.bidding_zone = pairs.zone_hi) AS price_b
       FROM pairs JOIN h ON h.bidding_zone IN (pairs.zone_lo, pairs.zone_hi) GROUP BY 1, 2, 3),
pair AS (SELECT zone_lo, zone_hi, period_start, price_a, price_b, abs(price_a - price_b) AS price_diff FROM pr WHERE price_a IS NOT NULL OR price_b IS NOT NULL) SELECT zone_lo, zone_hi, CAST(period_start AS DATE) AS date, count(*) AS intervals, count(*) FILTER (WHERE price_diff > 10.0) AS decoupled, max(price_diff) AS max_diff FROM pair GROUP BY 1, 2, 3
