SELECT *
FROM {{_repairs}}
WHERE repair_id IS NOT NULL AND mttr_hours > 0 AND repair_end > repair_start
