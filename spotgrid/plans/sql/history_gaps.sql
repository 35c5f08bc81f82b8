WITH r AS (SELECT bidding_zone, period_start, max(period_end) OVER (PARTITION BY bidding_zone ORDER BY period_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM price_history)
SELECT bidding_zone, reach AS gap_start, period_start AS gap_end, date_diff('minute', reach, period_start) AS missing_minutes FROM r WHERE period_start > reach
