WITH reports AS (
    SELECT vehicle_id, recorded_at, ota_version
    FROM {{_valid_telemetry}}
    WHERE vehicle_id IS NOT NULL AND recorded_at IS NOT NULL AND ota_version IS NOT NULL
),
exposure AS (
    SELECT ota_version,
           count(DISTINCT (vehicle_id, floor(epoch(recorded_at) / 604800))) AS vehicle_weeks
    FROM reports
    GROUP BY ALL
),
installed AS (
    SELECT vehicle_id, recorded_at, max(ota_version) AS version FROM reports GROUP BY ALL
),
attributed AS (
    SELECT version AS ota_version, component, count(*) AS faults
    FROM {{_dated_faults}} AS fault
    ASOF LEFT JOIN installed
        ON fault.vehicle_id = installed.vehicle_id AND occurred_at >= recorded_at
    GROUP BY ALL
),
grid AS (SELECT * FROM exposure LEFT JOIN (SELECT DISTINCT component FROM attributed) ON true)
SELECT ota_version, component, coalesce(faults, 0) AS faults, vehicle_weeks,
       1000 * coalesce(attributed.faults, 0) / vehicle_weeks AS faults_per_1000_weeks
FROM grid FULL JOIN attributed USING (ota_version, component)
