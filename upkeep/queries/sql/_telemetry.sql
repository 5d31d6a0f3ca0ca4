-- Raw telemetry with its UTC month.
SELECT *, date_trunc('month', recorded_at AT TIME ZONE 'UTC')::DATE AS period_month
FROM raw_telemetry
