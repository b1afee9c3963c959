SELECT contract_id, company, month, expected::DOUBLE AS expected_payment,
       paid::DOUBLE AS total_paid, paid_raw::DOUBLE AS total_paid_raw
FROM led
