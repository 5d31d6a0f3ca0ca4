WITH marts (table_name, has_key, events) AS (
    SELECT 'etl_mttr_by_component', component || severity || period_month IS NOT NULL, total_repairs
    FROM {{etl_mttr_by_component}}
    UNION ALL
    SELECT 'etl_failure_rates', vehicle_id || component || period_month IS NOT NULL, fault_count
    FROM {{etl_failure_rates}}
    UNION ALL
    SELECT 'etl_vehicle_health', vehicle_id || period_month IS NOT NULL, total_fault_count
    FROM {{etl_vehicle_health}}
    UNION ALL
    SELECT unnest(['etl_mttr_by_component', 'etl_failure_rates', 'etl_vehicle_health']), NULL, NULL
)
SELECT table_name,
       count(*) FILTER (has_key) AS row_count,
       count(*) FILTER (NOT has_key) AS rows_refused,
       coalesce(sum(events) FILTER (has_key), 0)::BIGINT AS event_total
FROM marts
GROUP BY ALL
