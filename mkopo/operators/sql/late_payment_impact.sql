, delivered AS (
    SELECT contract_id, pay_month, total_paid FROM payments
    UNION ALL SELECT contract_id, pay_month, total_paid FROM late_payments
),
delivered_months AS (
    SELECT contract_id, coalesce(total_paid, 0) AS amt,
        date_trunc('month',
            CASE WHEN regexp_full_match(regexp_replace(pay_month, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN try_cast(regexp_replace(pay_month, '^\s+|\s+$', '', 'g') AS DATE) END)::DATE AS m
    FROM delivered
),
receipts_after AS (
    SELECT contract_id, m AS month, sum(amt) AS raw FROM delivered_months WHERE m IS NOT NULL GROUP BY ALL
),
led_after AS (
    SELECT s.company, s.month, s.expected,
           round_even(CASE WHEN s.company IS NULL THEN 0 ELSE coalesce(r.raw, 0) END, 2) AS paid
    FROM sched s LEFT JOIN receipts_after r USING (contract_id, month)
    WHERE s.contract_type = 'FINANCED'
),
before_totals AS (
    SELECT company, month, coalesce(sum(expected), 0) AS e, coalesce(sum(paid), 0) AS t
    FROM led WHERE company IS NOT NULL AND month <= DATE '2025-12-31' GROUP BY ALL
),
after_totals AS (
    SELECT company, month, coalesce(sum(expected), 0) AS e, coalesce(sum(paid), 0) AS t
    FROM led_after WHERE company IS NOT NULL AND month <= DATE '2025-12-31' GROUP BY ALL
)
SELECT company, month, b.t::DOUBLE AS total_paid_before, a.t::DOUBLE AS total_paid_after,
       a.t::DOUBLE - b.t::DOUBLE AS paid_change,
       round_even(100.0 * b.t::DOUBLE / nullif(b.e::DOUBLE, 0) * 100, 0) / 100 AS collection_rate_before,
       round_even(100.0 * a.t::DOUBLE / nullif(a.e::DOUBLE, 0) * 100, 0) / 100 AS collection_rate_after
FROM before_totals b FULL OUTER JOIN after_totals a USING (company, month)
