SELECT component, count(*) AS faults
FROM {{_selected_faults}}
GROUP BY ALL
ORDER BY faults DESC, component
