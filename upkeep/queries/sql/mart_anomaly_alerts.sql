WITH scored AS (
    SELECT *, ((total_faults - avg_faults) / nullif(stddev_faults, 0))::DECIMAL(28, 10) AS z
    FROM {{mart_failure_rates}}
    JOIN {{fault_baselines}} USING (vehicle_id, component)
)
SELECT vehicle_id, vehicle_model, fleet_id, component, period_month,
       total_faults, critical_faults, avg_faults, stddev_faults,
       (total_faults - avg_faults)::DECIMAL(28, 9)::DECIMAL(18, 2) AS deviation_from_mean,
       z::DECIMAL(8, 2) AS z_score,
       true AS is_anomaly,
       if(z >= 3, 'critical', 'warning') AS alert_level
FROM scored
WHERE z >= 2
