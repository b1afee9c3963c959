SELECT contract_id, company, month,
       greatest(datediff('day', greatest(month, reg), least((month + INTERVAL 1 MONTH)::DATE, reg + tenor)), 0)::INTEGER
           AS billed_days,
       round_even(daily * greatest(datediff('day', greatest(month, reg),
                                            least((month + INTERVAL 1 MONTH)::DATE, reg + tenor)), 0), 2)::DOUBLE
           AS expected_payment
FROM (
    SELECT contract_id, company, reg, tenor, daily, month::DATE AS month
    FROM (
        SELECT *, unnest(generate_series(start_m::TIMESTAMP, end_m::TIMESTAMP, INTERVAL 1 MONTH)) AS month
        FROM cal_c
        WHERE start_m IS NOT NULL AND end_m IS NOT NULL AND end_m >= start_m
    )
)
