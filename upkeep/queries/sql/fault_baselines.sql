SELECT vehicle_id, component,
       list_avg(counts) AS avg_faults,
       list_stddev_samp(counts) AS stddev_faults,
       list_max(counts) AS max_faults,
       len(counts) AS months_observed
FROM (
    SELECT vehicle_id, component, list(total_faults) AS counts
    FROM {{mart_failure_rates}}
    GROUP BY ALL
)
WHERE len(counts) >= 3
