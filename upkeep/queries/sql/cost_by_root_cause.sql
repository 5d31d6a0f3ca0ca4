SELECT root_cause, coalesce(sum(cost), 0)::DECIMAL(18, 2) AS total_cost
FROM {{_selected_repairs}}
WHERE root_cause IS NOT NULL
GROUP BY ALL
ORDER BY total_cost DESC, root_cause
