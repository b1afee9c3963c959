SELECT company, month, baseunit_productname, product_family,
       coalesce(sum(expected), 0)::DOUBLE AS expected_payment, coalesce(sum(paid), 0)::DOUBLE AS total_paid,
       round_even(100.0 * coalesce(sum(paid), 0)::DOUBLE / nullif(coalesce(sum(expected), 0)::DOUBLE, 0) * 100, 0) / 100
           AS collection_rate
FROM book
WHERE company IS NOT NULL AND baseunit_productname IS NOT NULL AND product_family IS NOT NULL
GROUP BY ALL
