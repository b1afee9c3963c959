SELECT company, month, from_bucket, to_bucket, n::BIGINT AS contracts,
       round_even(100.0 * n / sum(n) OVER (PARTITION BY company, month, from_bucket) * 100, 0) / 100 AS roll_rate
FROM (
    SELECT cur.company, cur.month, prev.bucket AS from_bucket, cur.bucket AS to_bucket, count(*) AS n
    FROM streak cur
    JOIN streak prev
      ON prev.contract_id = cur.contract_id
     AND prev.month = (cur.month - INTERVAL 1 MONTH)::DATE
    WHERE cur.company IS NOT NULL AND cur.month <= (SELECT cut FROM cutoff)
    GROUP BY ALL
)
