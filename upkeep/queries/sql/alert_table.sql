SELECT alert_level, vehicle_id, vehicle_model, component,
       strftime(period_month, '%Y-%m') AS period_month,
       total_faults,
       (round_even(round(avg_faults * 10, 8), 0) / 10)::DECIMAL(18, 1) AS avg_faults,
       z_score
FROM {{mart_anomaly_alerts}}
ORDER BY z_score DESC, vehicle_id, component, period_month NULLS FIRST
