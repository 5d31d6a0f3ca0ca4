WITH fault AS (
    SELECT *, date_trunc('month', occurred_at AT TIME ZONE 'UTC') AS month FROM {{slice_faults}}
),
repair AS (SELECT *, parts_cost_usd + labor_cost_usd AS cost FROM {{slice_repairs}}),
calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM fault
)
SELECT 'severity' AS panel, severity AS label, count(*)::DOUBLE AS amount FROM fault GROUP BY 2
UNION ALL
SELECT 'component', component, count(*) FROM fault GROUP BY 2
UNION ALL
SELECT 'month', strftime(month, '%Y-%m'), count(fault_id)
FROM calendar LEFT JOIN fault USING (month)
GROUP BY 2
UNION ALL (
    SELECT 'top_vehicles', vehicle_id, count(*)
    FROM fault
    WHERE vehicle_id IS NOT NULL
    GROUP BY 2
    ORDER BY 3 DESC, 2
    LIMIT 10
)
UNION ALL
SELECT 'mttr', component, avg(mttr_hours) FROM repair GROUP BY 2
UNION ALL
SELECT 'cost', component, coalesce(sum(cost), 0) FROM repair GROUP BY 2
UNION ALL
SELECT 'root_cause', root_cause, coalesce(sum(cost), 0)
FROM repair
WHERE root_cause IS NOT NULL
GROUP BY 2
