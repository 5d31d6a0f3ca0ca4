SELECT fault.*,
       date_trunc('month', occurred_at AT TIME ZONE 'UTC')::DATE AS fault_month,
       vehicle_model, fleet_id, battery_capacity_kwh, manufactured_date,
       year(age(occurred_at AT TIME ZONE 'UTC', manufactured_date::TIMESTAMP))::INTEGER
           AS vehicle_age_years
FROM {{stg_fault_codes}} AS fault
LEFT JOIN {{stg_vehicles}} USING (vehicle_id)
