WITH calendar AS (
    SELECT unnest(generate_series(min(period_month), max(period_month), INTERVAL 1 MONTH)) AS month
    FROM {{_selected_repairs}}
)
SELECT last_day(month) AS month_end, coalesce(sum(cost), 0)::DECIMAL(18, 2) AS total_cost
FROM calendar
LEFT JOIN {{_selected_repairs}} ON period_month = month
GROUP BY ALL
ORDER BY month_end
