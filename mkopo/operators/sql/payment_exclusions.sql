SELECT contract_id, pay_text AS pay_month, total_paid::DOUBLE AS total_paid, reason
FROM (
    SELECT pm.contract_id, pm.pay_text, pm.total_paid,
        CASE WHEN pm.m IS NULL THEN 'bad_month'
             WHEN c.contract_id IS NULL THEN 'orphan'
             WHEN c.company IS NULL THEN 'no_company'
             WHEN c.contract_type IS DISTINCT FROM 'FINANCED' THEN 'not_financed'
             WHEN c.start_m IS NULL OR c.end_m IS NULL OR pm.m < c.start_m OR pm.m > c.end_m
                  THEN 'outside_schedule'
             ELSE 'in_ledger' END AS reason
    FROM pm LEFT JOIN cal_c c USING (contract_id)
)
WHERE reason <> 'in_ledger'
