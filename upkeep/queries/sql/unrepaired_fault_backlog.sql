WITH lives AS (
    SELECT component, period_month AS opened_in,
           (SELECT date_trunc('month', min(repair_end) AT TIME ZONE 'UTC')::DATE
            FROM {{_valid_repairs}} AS repair
            WHERE repair.fault_id = fault.fault_id AND repair_end >= occurred_at) AS repaired_in
    FROM {{_dated_faults}} AS fault
),
calendar AS (
    SELECT component,
           unnest(generate_series(
               min(opened_in),
               (SELECT max(coalesce(repaired_in, opened_in)) FROM lives),
               INTERVAL 1 MONTH
           ))::DATE AS period_month
    FROM lives
    GROUP BY component
)
SELECT component, period_month,
       count(*) FILTER (opened_in = period_month) AS opened,
       count(*) FILTER (repaired_in = period_month) AS repaired,
       count(*) FILTER (opened_in <= period_month AND coalesce(repaired_in > period_month, true))
           AS backlog
FROM calendar
JOIN lives USING (component)
GROUP BY ALL
