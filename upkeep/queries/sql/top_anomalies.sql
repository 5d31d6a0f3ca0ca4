SELECT (row_number() OVER strongest)::INTEGER AS rank_no,
       vehicle_id, vehicle_model, fleet_id, component, period_month,
       total_faults, z_score, alert_level
FROM {{mart_anomaly_alerts}}
WINDOW strongest AS (ORDER BY z_score DESC, period_month DESC NULLS LAST, vehicle_id, component)
ORDER BY rank_no
LIMIT 20
