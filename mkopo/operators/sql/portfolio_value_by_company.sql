SELECT company, sum(e::DOUBLE * power(power(1.15, 1.0 / 12), -i)) AS portfolio_value
FROM (
    SELECT company, month, e, row_number() OVER (PARTITION BY company ORDER BY month) AS i
    FROM (SELECT company, month, round_even(sum(expected), 2) AS e FROM proj
          WHERE company IS NOT NULL GROUP BY ALL)
)
GROUP BY company
