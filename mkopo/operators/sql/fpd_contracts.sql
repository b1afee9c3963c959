SELECT contract_id, company, reg_month, fpd_m AS fpd_month, expected::DOUBLE AS expected_payment,
       fpd_paid::DOUBLE AS fpd_total_paid, fpd_flag AS FPD_flag, fpd_zero AS FPD_zero_flag
FROM fpd
