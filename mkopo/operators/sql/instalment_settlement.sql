, due AS (
    SELECT contract_id, company, month, expected,
           sum(expected) OVER (PARTITION BY contract_id ORDER BY month ROWS UNBOUNDED PRECEDING) AS so_far
    FROM led WHERE company IS NOT NULL AND expected > 0 AND month <= (SELECT cut FROM cutoff)
),
money AS (
    SELECT contract_id, month, sum(round_even(raw, 2)) OVER (PARTITION BY contract_id ORDER BY month ROWS UNBOUNDED PRECEDING) AS total,
           sum(round_even(raw, 2)) OVER (PARTITION BY contract_id) AS whole
    FROM receipts
),
settled AS (
    SELECT d.contract_id, d.company, d.month, d.expected, d.so_far, min(m.month) FILTER (m.total >= d.so_far) AS settled_month,
           coalesce(any_value(m.whole), 0) AS whole
    FROM due d LEFT JOIN money m USING (contract_id) GROUP BY ALL
)
SELECT contract_id, company, month, expected::DOUBLE AS expected_payment, so_far::DOUBLE AS due_to_date, settled_month,
       datediff('month', month, settled_month)::INTEGER AS months_late,
       greatest(0, least(expected, so_far - whole))::DOUBLE AS open_amount
FROM settled
