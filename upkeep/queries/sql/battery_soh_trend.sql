SELECT period_month,
       avg(vehicle.avg_battery_soh_pct) AS avg_battery_soh_pct,
       sum(vehicle.avg_battery_soh_pct - 80) < 0 AS below_threshold
FROM {{telemetry_monthly}} AS vehicle
WHERE period_month IS NOT NULL
GROUP BY ALL
