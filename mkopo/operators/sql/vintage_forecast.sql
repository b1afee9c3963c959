, owners AS (
    SELECT contract_id, company, owed, date_trunc('month', reg)::DATE AS vintage FROM tape
    WHERE company IS NOT NULL AND reg IS NOT NULL AND date_trunc('month', reg) <= (SELECT cut FROM cutoff)
),
pools AS (
    SELECT company, vintage, count(*) AS contracts, sum(coalesce(owed, 0)) AS owed,
           datediff('month', vintage, (SELECT cut FROM cutoff)) AS last_age
    FROM owners GROUP BY company, vintage
),
curve AS (
    SELECT p.company, p.vintage, p.last_age, a.age, coalesce((
        SELECT sum(r.raw) FROM receipts r JOIN owners o USING (contract_id)
        WHERE o.company = p.company AND o.vintage = p.vintage AND r.month <= p.vintage + INTERVAL (a.age) MONTH), 0) AS paid
    FROM pools p JOIN (SELECT unnest(range(0, 1200)) AS age) a ON a.age <= p.last_age
),
growth AS (
    SELECT b.company, a.age, CASE WHEN sum(a.paid) > 0 THEN sum(b.paid)::DOUBLE / sum(a.paid)::DOUBLE ELSE 1 END AS g
    FROM curve a JOIN curve b ON b.company = a.company AND b.vintage = a.vintage AND b.age = a.age + 1 GROUP BY ALL
),
forecast AS (
    SELECT p.company, p.vintage, p.contracts, p.owed::DOUBLE AS total_owed, c.paid::DOUBLE AS paid_to_date,
           c.paid::DOUBLE * coalesce((SELECT product(g) FROM growth WHERE growth.company = p.company AND growth.age >= p.last_age), 1) AS forecast_paid
    FROM pools p JOIN curve c ON c.company = p.company AND c.vintage = p.vintage AND c.age = p.last_age
)
SELECT *, forecast_paid / nullif(total_owed, 0) AS forecast_share FROM forecast
