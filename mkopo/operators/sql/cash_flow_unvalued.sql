SELECT company, product_family, baseunit_productname, month,
       0::DOUBLE AS disbursed_amount, e::DOUBLE AS expected_payment, t::DOUBLE AS total_paid,
       t::DOUBLE AS net_cash_flow,
       sum(t) OVER (PARTITION BY company, product_family, baseunit_productname ORDER BY month)::DOUBLE
           AS cumulative_net_cash_flow
FROM (
    SELECT company, product_family, baseunit_productname, month,
           coalesce(sum(e), 0) AS e, coalesce(sum(t), 0) AS t
    FROM (
        SELECT company, product_family, baseunit_productname, start_m AS month, 0 AS e, 0 AS t
        FROM cal_c
        WHERE company IS NOT NULL AND product_family IS NOT NULL AND baseunit_productname IS NOT NULL
          AND start_m IS NOT NULL
        UNION ALL
        SELECT company, product_family, baseunit_productname, month, expected, paid
        FROM book
        WHERE company IS NOT NULL AND product_family IS NOT NULL AND baseunit_productname IS NOT NULL
    )
    GROUP BY ALL
)
