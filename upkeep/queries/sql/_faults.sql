-- Raw faults with their UTC month.
SELECT *, date_trunc('month', occurred_at AT TIME ZONE 'UTC')::DATE AS period_month
FROM raw_fault_codes
