SELECT vehicle_id, period_month,
       sum(cost)::DECIMAL(18, 2) AS total_repair_cost,
       avg(mttr_hours)::DECIMAL(28, 9)::DECIMAL(8, 2) AS avg_mttr_hours,
       count(*) AS total_repairs
FROM {{_valid_repairs}}
GROUP BY ALL
