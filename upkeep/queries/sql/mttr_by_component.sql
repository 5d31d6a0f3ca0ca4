SELECT component, avg(mttr_hours) AS mttr_hours
FROM {{_selected_repairs}}
GROUP BY ALL
ORDER BY 2 NULLS LAST, component
