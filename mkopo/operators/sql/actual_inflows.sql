SELECT company, product_family, baseunit_productname, month,
       coalesce(sum(paid), 0)::DOUBLE AS total_paid
FROM book
WHERE company IS NOT NULL AND product_family IS NOT NULL AND baseunit_productname IS NOT NULL
GROUP BY ALL
