SELECT *
FROM {{scan_database}}
WHERE repair_id IN (SELECT repair_id FROM {{_selected_repairs}})
ORDER BY repair_start NULLS LAST, repair_id
