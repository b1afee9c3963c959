SELECT month, expected::DOUBLE AS expected_payment FROM monthly_proj
