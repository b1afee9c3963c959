SELECT contract_id, company, month, expected::DOUBLE AS expected_payment, paid::DOUBLE AS total_paid,
       missed AS missed_payment, consec::INTEGER AS consec_missed
FROM streak
