SELECT company, vintage, months_on_book,
       sum(e) OVER w AS cum_expected_payment, sum(t) OVER w AS cum_total_paid,
       round_even(100.0 * (sum(t) OVER w) / nullif(sum(e) OVER w, 0) * 100, 0) / 100 AS cum_collection_rate
FROM (
    SELECT company, start_m AS vintage, mob AS months_on_book,
           coalesce(sum(expected), 0)::DOUBLE AS e, coalesce(sum(paid), 0)::DOUBLE AS t
    FROM book WHERE company IS NOT NULL GROUP BY ALL
)
WINDOW w AS (PARTITION BY company, vintage ORDER BY months_on_book ROWS UNBOUNDED PRECEDING)
