SELECT company, product_family, baseunit_productname, start_m AS month,
       coalesce(sum(coalesce(value_usd, 0)), 0)::DOUBLE AS disbursed_amount
FROM cal_c
WHERE company IS NOT NULL AND product_family IS NOT NULL AND baseunit_productname IS NOT NULL
  AND start_m IS NOT NULL
GROUP BY ALL
