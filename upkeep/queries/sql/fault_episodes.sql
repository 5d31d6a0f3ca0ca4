WITH work AS (
    SELECT fault_id, count(*) AS repairs, sum(parts_cost_usd + labor_cost_usd) AS spent
    FROM {{stg_repair_logs}}
    GROUP BY ALL
),
marked AS (
    SELECT *, epoch_us(occurred_at) - lag(epoch_us(occurred_at)) OVER pair > 86400000000 AS is_break
    FROM {{stg_fault_codes}}
    WHERE component IS NOT NULL AND occurred_at IS NOT NULL
    WINDOW pair AS (PARTITION BY vehicle_id, component ORDER BY occurred_at)
),
numbered AS (
    SELECT *, count(*) FILTER (is_break) OVER pair AS episode
    FROM marked
    WINDOW pair AS (PARTITION BY vehicle_id, component ORDER BY occurred_at)
)
SELECT vehicle_id, component, min(occurred_at) AS started_at, max(occurred_at) AS ended_at,
       count(*) AS faults,
       count(*) FILTER (NOT is_resolved) AS open_faults,
       arg_min(severity, list_position(['critical', 'high', 'medium', 'low'], severity))
           AS worst_severity,
       coalesce(sum(repairs), 0)::BIGINT AS repairs,
       coalesce(sum(spent), 0)::DECIMAL(18, 2) AS repair_cost
FROM numbered LEFT JOIN work USING (fault_id)
GROUP BY vehicle_id, component, episode
