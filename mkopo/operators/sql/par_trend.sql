SELECT company, month, cur::DOUBLE AS "Current", p120::DOUBLE AS PAR120, p30::DOUBLE AS PAR30,
       p60::DOUBLE AS PAR60, p90::DOUBLE AS PAR90, tot::DOUBLE AS Total_PAR,
       CASE WHEN tot > 0 THEN round_even(100.0 * p30::DOUBLE / tot::DOUBLE * 100, 0) / 100 ELSE 0 END AS PAR30_pct,
       CASE WHEN tot > 0 THEN round_even(100.0 * p60::DOUBLE / tot::DOUBLE * 100, 0) / 100 ELSE 0 END AS PAR60_pct,
       CASE WHEN tot > 0 THEN round_even(100.0 * p90::DOUBLE / tot::DOUBLE * 100, 0) / 100 ELSE 0 END AS PAR90_pct,
       CASE WHEN tot > 0 THEN round_even(100.0 * p120::DOUBLE / tot::DOUBLE * 100, 0) / 100 ELSE 0 END AS PAR120_pct,
       CASE WHEN tot > 0 THEN round_even(100.0 * cur::DOUBLE / tot::DOUBLE * 100, 0) / 100 ELSE 0 END AS Current_pct
FROM (
    SELECT *, cur + p30 + p60 + p90 + p120 AS tot FROM (
        SELECT company, month,
            coalesce(sum(expected) FILTER (WHERE bucket = 'Current'), 0) AS cur,
            coalesce(sum(expected) FILTER (WHERE bucket = 'PAR30'), 0) AS p30,
            coalesce(sum(expected) FILTER (WHERE bucket = 'PAR60'), 0) AS p60,
            coalesce(sum(expected) FILTER (WHERE bucket = 'PAR90'), 0) AS p90,
            coalesce(sum(expected) FILTER (WHERE bucket = 'PAR120'), 0) AS p120
        FROM streak WHERE company IS NOT NULL AND month <= (SELECT cut FROM cutoff)
        GROUP BY ALL
    )
)
