SELECT 'Parts' AS cost_type, coalesce(sum(parts_cost_usd), 0)::DECIMAL(18, 2) AS amount
FROM {{_selected_repairs}}
UNION ALL
SELECT 'Labor', coalesce(sum(labor_cost_usd), 0)::DECIMAL(18, 2)
FROM {{_selected_repairs}}
