SELECT c.contract_id,
       coalesce(c.down, 0)::DOUBLE AS down_payment_usd,
       coalesce(t.s, 0)::DOUBLE AS total_paid,
       (coalesce(t.s, 0) + coalesce(c.down, 0))::DOUBLE AS cumulative_paid
FROM c LEFT JOIN (SELECT contract_id, sum(amt) AS s FROM p GROUP BY contract_id) t USING (contract_id)
