SELECT f.contractid AS contract_id, c.reg_month_end AS registration_month, c.reg AS registration_date,
       f.company, f.country, f.gender, f.household_size, f.occupation, f.source_of_light, f.contract_type,
       f.product_family, f.baseunit_productname, f.has_accessory,
       coalesce(f.down_payment_usd, 0)::DOUBLE AS down_payment_usd,
       f.daily_payment_amount_usd::DOUBLE AS daily_payment_amount_usd, f.contract_tenor_days,
       f.contract_value_usd::DOUBLE AS contract_value_usd,
       (date_trunc('month', c.reg) + INTERVAL 1 MONTH)::DATE AS first_full_month,
       coalesce(t.s, 0)::DOUBLE AS total_paid,
       (coalesce(t.s, 0) + coalesce(f.down_payment_usd, 0))::DOUBLE AS cumulative_paid,
       k.start_m AS start_month, k.end_m AS end_month, k.start_m AS vintage, k.fpd_m AS fpd_month
FROM first_contract f
JOIN cal_c k ON k.contract_id = f.contractid
JOIN c ON c.contract_id = f.contractid
LEFT JOIN (SELECT contract_id, sum(amt) AS s FROM p GROUP BY contract_id) t ON t.contract_id = f.contractid
