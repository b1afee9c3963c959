SELECT contractid AS contract_id, registration_date, company, contract_type, contract_tenor_days, daily_payment_amount_usd, reason
FROM (
    SELECT *, CASE
        WHEN contractid IS NULL THEN 'bad_id'
        WHEN row_number() OVER (PARTITION BY contractid ORDER BY _pos) > 1 THEN 'repeated_id'
        WHEN contract_type IS NULL OR contract_type NOT IN ('FINANCED', 'CASH') THEN 'unknown_type'
        WHEN contract_type = 'CASH' THEN NULL
        WHEN company IS NULL THEN 'no_company'
        WHEN reg IS NULL THEN 'bad_date'
        WHEN contract_tenor_days IS NULL OR last_day(reg + contract_tenor_days) < last_day(reg) THEN 'bad_term'
        WHEN daily_payment_amount_usd IS NULL THEN 'no_amount' END AS reason
    FROM (SELECT *, CASE WHEN regexp_full_match(trimmed, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(trimmed AS DATE) END AS reg
          FROM (SELECT *, regexp_replace(registration_date, '^\s+|\s+$', '', 'g') AS trimmed FROM contract_rows))
)
WHERE reason IS NOT NULL
