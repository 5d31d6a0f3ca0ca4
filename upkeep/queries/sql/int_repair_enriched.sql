SELECT repair.*,
       parts_cost_usd + labor_cost_usd AS total_repair_cost,
       date_trunc('month', repair_start AT TIME ZONE 'UTC')::DATE AS repair_month,
       fault_code, occurred_at AS fault_occurred_at, vehicle_model, fleet_id
FROM {{stg_repair_logs}} AS repair
LEFT JOIN {{stg_vehicles}} USING (vehicle_id)
LEFT JOIN {{stg_fault_codes}} USING (fault_id)
