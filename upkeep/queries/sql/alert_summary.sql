SELECT count(*) AS total_alerts,
       count(*) FILTER (alert_level = 'critical') AS critical_alerts,
       count(*) FILTER (alert_level = 'warning') AS warning_alerts
FROM {{mart_anomaly_alerts}}
