WITH links (table_name, column_name) AS (
    VALUES ('raw_fault_codes', 'vehicle_id'), ('raw_repair_logs', 'vehicle_id'),
           ('raw_telemetry', 'vehicle_id'), ('raw_repair_logs', 'fault_id')
),
uses (table_name, column_name, id) AS (
    SELECT 'raw_fault_codes', 'vehicle_id', vehicle_id FROM raw_fault_codes
    UNION ALL SELECT 'raw_repair_logs', 'vehicle_id', vehicle_id FROM raw_repair_logs
    UNION ALL SELECT 'raw_telemetry', 'vehicle_id', vehicle_id FROM raw_telemetry
    UNION ALL SELECT 'raw_repair_logs', 'fault_id', fault_id FROM raw_repair_logs
),
known (column_name, id) AS (
    SELECT 'vehicle_id', vehicle_id FROM raw_vehicles
    UNION SELECT 'fault_id', fault_id FROM raw_fault_codes
)
SELECT links.*,
       count(uses.table_name) AS total_rows,
       count(uses.table_name) - count(uses.id) AS null_rows,
       count(uses.id) FILTER (known.id IS NULL) AS orphan_rows,
       count(DISTINCT uses.id) FILTER (known.id IS NULL) AS orphan_values
FROM links
LEFT JOIN uses USING (table_name, column_name)
LEFT JOIN known ON known.column_name = uses.column_name AND known.id = uses.id
GROUP BY ALL
