SELECT contract_id, company, month, expected::DOUBLE AS expected_payment FROM sched
