SELECT r.rate AS annual_rate,
       coalesce(sum(m.expected::DOUBLE * power(power(1 + r.rate, 1.0 / 12), -m.i)), 0) AS portfolio_value
FROM (SELECT unnest([0.0, 0.05, 0.10, 0.15, 0.20, 0.25])::DOUBLE AS rate) r
LEFT JOIN (SELECT *, row_number() OVER (ORDER BY month) AS i FROM monthly_proj) m ON true
GROUP BY r.rate
