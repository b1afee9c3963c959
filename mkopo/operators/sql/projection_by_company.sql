SELECT company, month, round_even(sum(expected), 2)::DOUBLE AS expected_payment
FROM proj WHERE company IS NOT NULL GROUP BY ALL
