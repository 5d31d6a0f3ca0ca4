WITH rules (table_name, column_name, rule) AS (
    SELECT 'raw_vehicles', unnest(['vehicle_id', 'model']), 'not_null'
    UNION ALL
    SELECT 'raw_fault_codes', unnest(['fault_id', 'vehicle_id', 'severity', 'occurred_at']),
           'not_null'
    UNION ALL
    SELECT 'raw_repair_logs', unnest(['repair_id', 'vehicle_id', 'repair_start', 'mttr_hours']),
           'not_null'
    UNION ALL
    SELECT 'raw_telemetry', unnest(['telemetry_id', 'vehicle_id', 'battery_soh_pct']), 'not_null'
    UNION ALL
    VALUES ('raw_fault_codes', 'severity', 'accepted_values'),
           ('raw_repair_logs', 'mttr_hours', 'positive'),
           ('raw_repair_logs', 'repair_end', 'after_start'),
           ('raw_telemetry', 'battery_soh_pct', 'range')
)
SELECT rules.*, count(found.rule) AS violations, count(found.rule) = 0 AS passed
FROM rules
LEFT JOIN {{rule_violations}} AS found USING (table_name, column_name, rule)
GROUP BY ALL
