, late AS (
    SELECT contract_id, total_paid, count(*) AS n, date_trunc('month', CASE
        WHEN regexp_full_match(regexp_replace(pay_month, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN try_cast(regexp_replace(pay_month, '^\s+|\s+$', '', 'g') AS DATE) END)::DATE AS month
    FROM late_payments GROUP BY ALL
),
earlier AS (
    SELECT contract_id, m AS month, total_paid, count(*) AS n FROM pm GROUP BY ALL
)
SELECT e.contract_id, e.month, e.total_paid, e.n AS delivered, l.n::BIGINT AS late, least(e.n, l.n)::BIGINT AS resent,
       (least(e.n, l.n) * e.total_paid)::DOUBLE AS resent_amount
FROM earlier e JOIN (SELECT contract_id, month, total_paid, sum(n) AS n FROM late GROUP BY ALL) l USING (contract_id, month, total_paid)
WHERE e.contract_id IN (SELECT contract_id FROM c)
