, own AS (
    SELECT company, product_family, mob, sum(coalesce(expected, 0)) AS due, sum(coalesce(paid, 0)) AS paid
    FROM book WHERE company IS NOT NULL AND product_family IS NOT NULL AND month <= (SELECT cut FROM cutoff) GROUP BY ALL
),
rated AS (
    SELECT a.company, a.due, a.paid, (
        SELECT sum(b.paid)::DOUBLE / nullif(sum(b.due), 0)::DOUBLE FROM own b
        WHERE b.product_family = a.product_family AND b.mob = a.mob AND b.company <> a.company) AS peer
    FROM own a
),
totals AS (
    SELECT company, coalesce(sum(due) FILTER (peer IS NOT NULL), 0)::DOUBLE AS expected_payment,
           coalesce(sum(paid) FILTER (peer IS NOT NULL), 0)::DOUBLE AS total_paid, coalesce(sum(due::DOUBLE * peer), 0) AS peer_paid,
           coalesce(sum(due) FILTER (peer IS NULL), 0)::DOUBLE AS unmatched_payment
    FROM rated GROUP BY company
)
SELECT *, 100 * total_paid / nullif(expected_payment, 0) AS collection_rate, 100 * peer_paid / nullif(expected_payment, 0) AS peer_rate
FROM totals
