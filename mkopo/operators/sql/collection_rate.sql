SELECT company, month, e::DOUBLE AS expected_payment, t::DOUBLE AS total_paid,
       round_even(100.0 * t::DOUBLE / nullif(e::DOUBLE, 0) * 100, 0) / 100 AS collection_rate,
       ct::DOUBLE AS cum_total_paid, ce::DOUBLE AS cum_expected_payment,
       round_even(100.0 * ct::DOUBLE / nullif(ce::DOUBLE, 0) * 100, 0) / 100 AS repayment_rate
FROM (
    SELECT *, sum(t) OVER (PARTITION BY company ORDER BY month) AS ct,
              sum(e) OVER (PARTITION BY company ORDER BY month) AS ce
    FROM (
        SELECT company, month, coalesce(sum(expected), 0) AS e, coalesce(sum(paid), 0) AS t
        FROM led WHERE company IS NOT NULL AND month <= DATE '2025-12-31' GROUP BY ALL
    )
)
