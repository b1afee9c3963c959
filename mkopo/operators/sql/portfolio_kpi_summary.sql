, monthly AS (
    SELECT company, month, sum(coalesce(expected, 0)) AS due, sum(paid) AS paid,
           coalesce(sum(expected) FILTER (bucket <> 'Current'), 0) AS late, count(*) AS n, count(*) FILTER (consec >= 5) AS lost
    FROM streak WHERE company IS NOT NULL AND month <= (SELECT cut FROM cutoff) AND month <= DATE '2025-12-31' GROUP BY ALL
)
SELECT company, month, round_even(100 * paid::DOUBLE / nullif(due, 0)::DOUBLE, 2) AS collection_rate,
       round_even(100 * (sum(paid) OVER so_far)::DOUBLE / nullif(sum(due) OVER so_far, 0)::DOUBLE, 2) AS repayment_rate,
       CASE WHEN due > 0 THEN round_even(100 * late::DOUBLE / due::DOUBLE, 2) ELSE 0 END AS par30_plus_pct,
       round_even(100 * lost::DOUBLE / n, 2) AS write_off_rate
FROM monthly WINDOW so_far AS (PARTITION BY company ORDER BY month ROWS UNBOUNDED PRECEDING)
