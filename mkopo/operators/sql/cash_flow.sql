SELECT company, product_family, baseunit_productname, month,
       coalesce(d.amt, 0)::DOUBLE AS disbursed_amount,
       coalesce(i.e, 0)::DOUBLE AS expected_payment,
       coalesce(i.t, 0)::DOUBLE AS total_paid,
       (coalesce(i.t, 0) - coalesce(d.amt, 0))::DOUBLE AS net_cash_flow,
       sum(coalesce(i.t, 0) - coalesce(d.amt, 0)) OVER (
           PARTITION BY company, product_family, baseunit_productname ORDER BY month)::DOUBLE
           AS cumulative_net_cash_flow
FROM (
    SELECT company, product_family, baseunit_productname, start_m AS month,
           sum(coalesce(value_usd, 0)) AS amt
    FROM cal_c
    WHERE company IS NOT NULL AND product_family IS NOT NULL AND baseunit_productname IS NOT NULL
      AND start_m IS NOT NULL
    GROUP BY ALL
) d
FULL OUTER JOIN (
    SELECT company, product_family, baseunit_productname, month,
           coalesce(sum(expected), 0) AS e, coalesce(sum(paid), 0) AS t
    FROM book
    WHERE company IS NOT NULL AND product_family IS NOT NULL AND baseunit_productname IS NOT NULL
    GROUP BY ALL
) i USING (company, product_family, baseunit_productname, month)
