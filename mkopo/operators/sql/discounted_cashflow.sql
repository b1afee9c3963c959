SELECT month, expected::DOUBLE AS expected_payment,
       power(power(1.15, 1.0 / 12), -i) AS discount_factor,
       expected::DOUBLE * power(power(1.15, 1.0 / 12), -i) AS discounted_cashflow
FROM (SELECT *, row_number() OVER (ORDER BY month) AS i FROM monthly_proj)
