, owners AS (
    SELECT * FROM tape WHERE company IS NOT NULL AND reg IS NOT NULL AND owed IS NOT NULL
),
events AS (
    SELECT DISTINCT company, month FROM (
        SELECT company, start_m AS month FROM owners JOIN cal_c USING (contract_id, company)
        UNION ALL SELECT company, month FROM owners JOIN receipts USING (contract_id))
),
balances AS (
    SELECT e.company, e.month, sum(greatest(o.owed - coalesce(
               (SELECT sum(raw) FROM receipts r WHERE r.contract_id = o.contract_id AND r.month <= e.month), 0), 0)) AS closing
    FROM events e JOIN owners o ON o.company = e.company AND date_trunc('month', o.reg) <= e.month
    GROUP BY ALL
),
flows AS (
    SELECT e.company, e.month, coalesce(b.closing, 0) AS closing,
        coalesce((SELECT sum(owed) FROM owners o WHERE o.company = e.company AND date_trunc('month', o.reg) = e.month), 0) AS originated,
        coalesce((SELECT sum(raw) FROM receipts r JOIN owners o USING (contract_id) WHERE o.company = e.company AND r.month = e.month), 0) AS received
    FROM events e LEFT JOIN balances b USING (company, month)
),
opened AS (
    SELECT *, coalesce(lag(closing) OVER (PARTITION BY company ORDER BY month), 0) AS opening FROM flows
)
SELECT company, month, opening::DOUBLE AS opening_balance, originated::DOUBLE AS originated, received::DOUBLE AS received,
       (opening + originated - closing)::DOUBLE AS applied, (received - (opening + originated - closing))::DOUBLE AS unapplied,
       closing::DOUBLE AS closing_balance
FROM opened
