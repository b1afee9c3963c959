SELECT pm.contract_id, pm.pm AS pay_month, pm.amt::DOUBLE AS total_paid, c.company,
       pm.m AS month, pm.m AS pay_month_only
FROM pm LEFT JOIN c USING (contract_id)
