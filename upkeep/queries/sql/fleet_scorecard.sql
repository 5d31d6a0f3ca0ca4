SELECT fleet_id, vehicle_model, period_month,
       count(*) AS vehicles,
       count(*) FILTER (health.avg_battery_soh_pct < 80) AS degraded_vehicles,
       avg(health.avg_battery_soh_pct) AS avg_battery_soh_pct,
       sum(total_faults)::BIGINT AS total_faults,
       sum(critical_faults)::BIGINT AS critical_faults,
       sum(total_repairs)::BIGINT AS total_repairs,
       sum(total_repair_cost)::DECIMAL(18, 2) AS total_repair_cost,
       avg(health.total_faults) AS faults_per_vehicle
FROM {{mart_vehicle_health}} AS health
LEFT JOIN {{stg_vehicles}} USING (vehicle_id)
WHERE health.vehicle_id IS NOT NULL AND period_month IS NOT NULL
GROUP BY ALL
