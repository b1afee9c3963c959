SELECT contract_id, reg AS registration_date,
       (date_trunc('month', reg) + INTERVAL 1 MONTH)::DATE AS first_full_month,
       start_m AS start_month, end_m AS end_month, start_m AS vintage, fpd_m AS fpd_month
FROM cal_c
