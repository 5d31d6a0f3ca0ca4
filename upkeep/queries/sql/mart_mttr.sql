SELECT component, severity, period_month,
       avg(mttr_hours)::DECIMAL(28, 9)::DECIMAL(8, 2) AS avg_mttr_hours,
       median(mttr_hours::DECIMAL(12, 4))::DECIMAL(8, 2) AS median_mttr_hours,
       min(mttr_hours) AS min_mttr_hours,
       max(mttr_hours) AS max_mttr_hours,
       count(*) AS total_repairs,
       sum(cost)::DECIMAL(18, 2) AS total_cost,
       avg(cost)::DECIMAL(28, 7)::DECIMAL(18, 2) AS avg_repair_cost,
       count(*) FILTER (warranty_claim) AS warranty_claims
FROM {{_valid_repairs}}
GROUP BY ALL
