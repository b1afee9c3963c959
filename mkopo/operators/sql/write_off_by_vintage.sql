SELECT company, start_m AS vintage, month, count(*)::BIGINT AS contracts,
       count(*) FILTER (WHERE consec >= 5)::BIGINT AS write_off_count,
       round_even(100.0 * (count(*) FILTER (WHERE consec >= 5))::DOUBLE / count(*) * 100, 0) / 100 AS write_off_rate
FROM streak
WHERE company IS NOT NULL AND start_m IS NOT NULL AND month <= (SELECT cut FROM cutoff)
GROUP BY ALL
