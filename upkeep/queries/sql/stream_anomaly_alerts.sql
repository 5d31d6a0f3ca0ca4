SELECT * EXCLUDE (avg_faults, stddev_faults, deviation_from_mean, is_anomaly)
FROM {{mart_anomaly_alerts}}
