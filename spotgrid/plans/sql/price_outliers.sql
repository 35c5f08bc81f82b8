WITH h AS (SELECT bidding_zone, period_start, period_end, CASE WHEN isnan(price_eur_mwh) THEN NULL ELSE price_eur_mwh END AS p,
       CAST(hour(period_start) AS INTEGER) AS hour,
       CAST(period_start AS DATE) AS date,
       isodow(period_start) >= 6 AS is_weekend
FROM price_history), s AS (SELECT bidding_zone, count(p) AS n, avg(p) AS m, stddev_samp(p) AS sd, min(p) AS lo, max(p) AS hi FROM h GROUP BY 1),
z AS (SELECT h.bidding_zone, h.period_start, h.p AS price_eur_mwh,
  CASE WHEN s.n >= 2 AND s.lo < s.hi THEN (h.p - s.m) / s.sd END AS z FROM h JOIN s USING (bidding_zone)) SELECT * FROM z WHERE abs(z) > 3
