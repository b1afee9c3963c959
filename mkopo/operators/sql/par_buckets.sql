SELECT company, month, bucket AS PAR_bucket, coalesce(sum(expected), 0)::DOUBLE AS par_amount
FROM streak WHERE company IS NOT NULL GROUP BY ALL
