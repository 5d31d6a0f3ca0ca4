-- Here and elsewhere a floating-point mean passes through nine places, which restores an exact tie
-- before the final cast rounds it.
SELECT component, severity, period_month,
       avg(mttr_hours)::DECIMAL(28, 9)::DECIMAL(8, 2) AS avg_mttr_hours,
       median(mttr_hours::DECIMAL(12, 4))::DECIMAL(8, 2) AS median_mttr_hours,
       count(*) AS total_repairs
FROM {{_repairs}}
GROUP BY ALL
