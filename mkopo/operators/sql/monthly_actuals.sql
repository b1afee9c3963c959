SELECT r.contract_id, c.company, r.month, r.raw::DOUBLE AS total_paid_raw,
       round_even(r.raw, 2)::DOUBLE AS total_paid
FROM receipts r JOIN c ON c.contract_id = r.contract_id AND c.company IS NOT NULL
