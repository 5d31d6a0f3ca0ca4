WITH calendar AS (
    SELECT unnest(generate_series(min(period_month), max(period_month), INTERVAL 1 MONTH)) AS month
    FROM {{_selected_faults}}
)
SELECT last_day(month) AS month_end, count(fault_id) AS faults
FROM calendar
LEFT JOIN {{_selected_faults}} ON period_month = month
GROUP BY ALL
ORDER BY month_end
