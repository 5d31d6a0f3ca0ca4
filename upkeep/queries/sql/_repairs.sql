-- Raw repairs with their cost and the UTC month of their start.
SELECT *,
       parts_cost_usd + labor_cost_usd AS cost,
       date_trunc('month', repair_start AT TIME ZONE 'UTC')::DATE AS period_month
FROM raw_repair_logs
