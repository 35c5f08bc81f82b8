WITH h AS (SELECT bidding_zone, period_start, period_end, CASE WHEN isnan(price_eur_mwh) THEN NULL ELSE price_eur_mwh END AS p,
       CAST(hour(period_start) AS INTEGER) AS hour,
       CAST(period_start AS DATE) AS date,
       isodow(period_start) >= 6 AS is_weekend
FROM price_history), m AS (SELECT
   round_even(CAST(sum(CAST(p AS DECIMAL(18,6))) FILTER (WHERE NOT is_weekend) AS DOUBLE) / count(p) FILTER (WHERE NOT is_weekend) * 100, 0) / 100 + 0.0 AS weekday_mean,
   round_even(CAST(sum(CAST(p AS DECIMAL(18,6))) FILTER (WHERE is_weekend) AS DOUBLE) / count(p) FILTER (WHERE is_weekend) * 100, 0) / 100 + 0.0 AS weekend_mean
 FROM h WHERE bidding_zone = 'LUMA')
SELECT weekday_mean, weekend_mean,
  CASE WHEN weekday_mean = 0 THEN NULL ELSE round_even((weekend_mean - weekday_mean) / weekday_mean * 100, 1) + 0.0 END AS pct_change FROM m
