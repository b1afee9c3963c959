SELECT month, contract_id, company, expected::DOUBLE AS expected_payment FROM proj
