, starts AS (
    SELECT s::DATE AS s FROM (SELECT unnest(generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2030-01-01', INTERVAL 1 MONTH)) AS s)
    WHERE s + INTERVAL 11 MONTH <= (SELECT cut FROM cutoff)
),
active AS (
    SELECT s, contract_id, company, daily, reg + tenor AS term_end FROM starts JOIN c
      ON company IS NOT NULL AND reg < s AND reg + tenor >= s
),
steps AS (SELECT unnest(range(0, 12)) AS i),
due AS (
    SELECT company, s, count(DISTINCT contract_id) AS contracts,
           sum(coalesce(daily, 0)::DOUBLE * day(last_day((s + INTERVAL (i) MONTH)::DATE)) * power(1.15, -(i + 1) / 12.0)) AS projected
    FROM active JOIN steps ON s + INTERVAL (i) MONTH <= term_end GROUP BY ALL
),
came AS (
    SELECT a.company, s, sum(raw::DOUBLE * power(1.15, -(datediff('month', s, month) + 1) / 12.0)) AS received
    FROM active a JOIN receipts r ON r.contract_id = a.contract_id AND r.month BETWEEN s AND s + INTERVAL 11 MONTH GROUP BY ALL
)
SELECT company, s AS start_month, contracts, projected AS projected_value, coalesce(received, 0) AS received_value,
       coalesce(received, 0) / nullif(projected, 0) AS received_share
FROM due LEFT JOIN came USING (company, s)
