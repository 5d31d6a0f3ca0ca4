WITH followed AS (
    SELECT service_center, component,
           EXISTS (
               FROM {{_dated_faults}} AS fault
               WHERE fault.vehicle_id = repair.vehicle_id
                 AND fault.component = repair.component
                 AND occurred_at > repair_end
                 AND occurred_at <= repair_end + INTERVAL 720 HOUR
           ) AS came_back
    FROM {{_valid_repairs}} AS repair
    WHERE vehicle_id IS NOT NULL AND component IS NOT NULL
)
SELECT service_center, component,
       count(*) AS repairs,
       count(*) FILTER (came_back) AS comebacks,
       avg(if(came_back, 100, 0))::DECIMAL(28, 9)::DECIMAL(5, 2) AS comeback_pct
FROM followed
GROUP BY ALL
