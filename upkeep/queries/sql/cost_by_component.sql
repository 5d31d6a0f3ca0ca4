SELECT component, coalesce(sum(cost), 0)::DECIMAL(18, 2) AS total_cost
FROM {{_selected_repairs}}
GROUP BY ALL
ORDER BY total_cost, component
