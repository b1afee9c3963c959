SELECT company, reg_month, fpd_m AS fpd_month, count(*)::BIGINT AS contracts,
       count(*) FILTER (WHERE fpd_flag)::BIGINT AS FPD_count,
       round_even(100.0 * (count(*) FILTER (WHERE fpd_flag)) / count(*) * 100, 0) / 100 AS FPD_rate,
       count(*) FILTER (WHERE fpd_zero)::BIGINT AS FPD_zero_count,
       round_even(100.0 * (count(*) FILTER (WHERE fpd_zero)) / count(*) * 100, 0) / 100 AS FPD_zero_rate
FROM fpd WHERE company IS NOT NULL GROUP BY ALL
