SELECT 'Estimated Portfolio Value (12-month discounted cash flow)' AS Metric,
       coalesce(sum(expected::DOUBLE * power(power(1.15, 1.0 / 12), -i)), 0) AS Value
FROM (SELECT *, row_number() OVER (ORDER BY month) AS i FROM monthly_proj)
