-- Shared steps of the reference queries, as DuckDB common table expressions over
-- the views contracts, payments and late_payments.
contract_rows AS (
    SELECT *, row_number() OVER () AS _pos FROM contracts
),
first_contract AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY contractid ORDER BY _pos) AS _rn
        FROM contract_rows
    ) WHERE _rn = 1
),
c AS (
    SELECT
        contractid AS contract_id,
        CASE WHEN regexp_full_match(regexp_replace(registration_date, '^\s+|\s+$', '', 'g'),
                                    '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_cast(regexp_replace(registration_date, '^\s+|\s+$', '', 'g') AS DATE) END AS reg,
        CASE WHEN regexp_full_match(regexp_replace(registration_month, '^\s+|\s+$', '', 'g'),
                                    '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_cast(regexp_replace(registration_month, '^\s+|\s+$', '', 'g') AS DATE) END AS reg_month_end,
        company, country, source_of_light, contract_type, product_family, baseunit_productname,
        down_payment_usd AS down, daily_payment_amount_usd AS daily,
        contract_tenor_days AS tenor, contract_value_usd AS value_usd
    FROM first_contract
),
cal_c AS (
    SELECT *,
        date_trunc('month', reg)::DATE AS start_m,
        date_trunc('month', reg + tenor)::DATE AS end_m,
        (date_trunc('month', reg) + INTERVAL (CASE WHEN day(reg) <= 5 THEN 1 ELSE 2 END) MONTH)::DATE AS fpd_m
    FROM c
),
payment_rows AS (
    SELECT contract_id, pay_month, total_paid FROM payments
),
p AS (
    SELECT
        contract_id,
        pay_month AS pay_text,
        CASE WHEN regexp_full_match(regexp_replace(pay_month, '^\s+|\s+$', '', 'g'),
                                    '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_cast(regexp_replace(pay_month, '^\s+|\s+$', '', 'g') AS DATE) END AS pm,
        total_paid,
        coalesce(total_paid, 0) AS amt
    FROM payment_rows
),
pm AS (
    SELECT *, date_trunc('month', pm)::DATE AS m FROM p
),
sched AS (
    SELECT contract_id, company, contract_type, reg, tenor, start_m, fpd_m, product_family,
           baseunit_productname, country, source_of_light,
           month::DATE AS month,
           round_even(daily * day(last_day(month::DATE)), 2) AS expected
    FROM (
        SELECT *, unnest(generate_series(start_m::TIMESTAMP, end_m::TIMESTAMP, INTERVAL 1 MONTH)) AS month
        FROM cal_c
        WHERE start_m IS NOT NULL AND end_m IS NOT NULL AND end_m >= start_m
    )
),
receipts AS (
    SELECT contract_id, m AS month, sum(amt) AS raw FROM pm WHERE m IS NOT NULL GROUP BY ALL
),
led AS (
    SELECT s.*,
           coalesce(r.raw, 0) AS received,
           CASE WHEN s.company IS NULL THEN 0 ELSE coalesce(r.raw, 0) END AS paid_raw,
           round_even(CASE WHEN s.company IS NULL THEN 0 ELSE coalesce(r.raw, 0) END, 2) AS paid
    FROM sched s LEFT JOIN receipts r USING (contract_id, month)
    WHERE s.contract_type = 'FINANCED'
),
islands AS (
    SELECT *,
        coalesce(paid < expected, false) AS missed,
        sum(CASE WHEN coalesce(paid < expected, false) THEN 0 ELSE 1 END)
            OVER (PARTITION BY contract_id ORDER BY month ROWS UNBOUNDED PRECEDING) AS island
    FROM led
),
streak AS (
    SELECT *,
        CASE WHEN missed THEN
            count(*) FILTER (WHERE missed) OVER (PARTITION BY contract_id, island ORDER BY month
                                                 ROWS UNBOUNDED PRECEDING)
        ELSE 0 END AS consec,
        CASE WHEN (CASE WHEN missed THEN count(*) FILTER (WHERE missed) OVER (
                       PARTITION BY contract_id, island ORDER BY month ROWS UNBOUNDED PRECEDING)
                   ELSE 0 END) >= 4 THEN 'PAR120'
             WHEN (CASE WHEN missed THEN count(*) FILTER (WHERE missed) OVER (
                       PARTITION BY contract_id, island ORDER BY month ROWS UNBOUNDED PRECEDING)
                   ELSE 0 END) = 3 THEN 'PAR90'
             WHEN (CASE WHEN missed THEN count(*) FILTER (WHERE missed) OVER (
                       PARTITION BY contract_id, island ORDER BY month ROWS UNBOUNDED PRECEDING)
                   ELSE 0 END) = 2 THEN 'PAR60'
             WHEN (CASE WHEN missed THEN count(*) FILTER (WHERE missed) OVER (
                       PARTITION BY contract_id, island ORDER BY month ROWS UNBOUNDED PRECEDING)
                   ELSE 0 END) = 1 THEN 'PAR30'
             ELSE 'Current' END AS bucket
    FROM islands
),
cutoff AS (
    SELECT max(pm) AS cut FROM pm
),
book AS (
    SELECT *,
        floor(datediff('day', reg, month) / 30.0)::INTEGER AS mob,
        floor(tenor / 30.0)::INTEGER AS tenor_m
    FROM led
    WHERE floor(datediff('day', reg, month) / 30.0) >= 0
      AND floor(datediff('day', reg, month) / 30.0) <= floor(tenor / 30.0)
),
fpd AS (
    SELECT contract_id, company, start_m AS reg_month, fpd_m, product_family, baseunit_productname,
           expected, received AS fpd_paid,
           coalesce(received < expected, false) AS fpd_flag,
           received = 0 AS fpd_zero
    FROM led WHERE month = fpd_m
),
proj_cal AS (
    SELECT (DATE '2025-08-01' + INTERVAL (i) MONTH)::DATE AS month FROM range(12) t(i)
),
proj AS (
    SELECT k.month, c.contract_id, c.company, c.daily * day(last_day(k.month)) AS expected
    FROM c JOIN proj_cal k
      ON c.reg IS NOT NULL AND c.tenor IS NOT NULL AND c.reg <= k.month AND k.month <= c.reg + c.tenor
),
monthly_proj AS (
    SELECT month, round_even(sum(expected), 2) AS expected FROM proj GROUP BY month
),
arrears AS (
    SELECT contract_id, company, consec, bucket FROM (
        SELECT *, row_number() OVER (PARTITION BY contract_id ORDER BY month DESC) AS latest
        FROM streak WHERE month <= (SELECT cut FROM cutoff)
    ) WHERE latest = 1
),
tape AS (
    SELECT c.*, c.daily * c.tenor AS owed, coalesce(r.paid, 0) AS paid,
           CASE WHEN c.daily * c.tenor < coalesce(r.paid, 0) THEN 0 ELSE c.daily * c.tenor - coalesce(r.paid, 0) END AS left_to_pay
    FROM c LEFT JOIN (SELECT contract_id, sum(raw) AS paid FROM receipts GROUP BY contract_id) r USING (contract_id)
    WHERE c.contract_type = 'FINANCED'
),
balance AS (
    SELECT *, greatest(
        sum(coalesce(expected, 0)) OVER (PARTITION BY contract_id)
        - sum(paid) OVER (PARTITION BY contract_id ORDER BY month ROWS UNBOUNDED PRECEDING), 0) AS bal
    FROM streak WHERE company IS NOT NULL
)
