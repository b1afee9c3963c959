SELECT 'contracts' AS source, contractid AS id, 'registration_month' AS column_name,
       registration_month AS raw,
       CASE WHEN regexp_full_match(regexp_replace(registration_month, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(regexp_replace(registration_month, '^\s+|\s+$', '', 'g') AS DATE) END AS parsed
FROM contracts
UNION ALL
SELECT 'contracts', contractid, 'registration_date', registration_date,
       CASE WHEN regexp_full_match(regexp_replace(registration_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(regexp_replace(registration_date, '^\s+|\s+$', '', 'g') AS DATE) END
FROM contracts
UNION ALL
SELECT 'payments', contract_id, 'pay_month', pay_text, pm FROM p
