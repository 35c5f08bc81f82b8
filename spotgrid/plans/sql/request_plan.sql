SELECT bidding_zone, domain_code,
       strftime(DATE '2026-10-29' - INTERVAL 7 DAY, '%Y%m%d') || '0000' AS window_start,
       strftime(DATE '2026-10-29', '%Y%m%d') || '0000' AS window_end
FROM market_zones
