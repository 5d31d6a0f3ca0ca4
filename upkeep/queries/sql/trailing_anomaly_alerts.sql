-- With the empty months written out as rows.
WITH calendar AS (
    SELECT vehicle_id, component,
           unnest(generate_series(min(period_month), max(period_month), INTERVAL 1 MONTH))::DATE
               AS period_month
    FROM {{_dated_faults}}
    GROUP BY vehicle_id, component
),
counts AS (
    SELECT calendar.*, count(fault_id) AS total_faults
    FROM calendar
    LEFT JOIN {{_dated_faults}} USING (vehicle_id, component, period_month)
    GROUP BY ALL
),
baselines AS (
    SELECT *,
           (count(*) OVER past_year)::INTEGER AS baseline_months,
           avg(total_faults) OVER past_year AS avg_faults,
           stddev_samp(total_faults) OVER past_year AS stddev_faults
    FROM counts
    WINDOW past_year AS (
        PARTITION BY vehicle_id, component
        ORDER BY period_month ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING
    )
)
SELECT *,
       (total_faults - avg_faults) / stddev_faults AS z_score,
       if(round(z_score, 10) >= 3, 'critical', 'warning') AS alert_level
FROM baselines
WHERE baseline_months >= 3 AND stddev_faults > 0 AND round(z_score, 10) >= 2
