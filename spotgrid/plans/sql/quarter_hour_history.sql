WITH q AS (SELECT *, unnest(generate_series(time_bucket(INTERVAL 15 MINUTE, period_start), period_end, INTERVAL 15 MINUTE)) AS quarter
FROM price_history)
SELECT bidding_zone, quarter AS period_start, quarter + INTERVAL 15 MINUTE AS period_end,
       CASE WHEN isnan(price_eur_mwh) THEN NULL ELSE price_eur_mwh END AS price_eur_mwh,
       CAST(date_diff('minute', q.period_start, q.period_end) AS INTEGER) AS source_minutes
FROM q WHERE quarter >= q.period_start AND quarter < q.period_end
QUALIFY row_number() OVER (PARTITION BY bidding_zone, quarter ORDER BY q.period_start DESC) = 1
