WITH RECURSIVE clipping AS (
    SELECT vehicle_id, component, count(*) AS months_observed, 0 AS rounds, list(faults) AS counts
    FROM (
        SELECT vehicle_id, component, period_month, count(*) AS faults
        FROM {{_dated_faults}}
        GROUP BY ALL
    )
    GROUP BY vehicle_id, component
    HAVING count(*) >= 3
    UNION ALL
    SELECT vehicle_id, component, months_observed, rounds + 1,
           list_filter(counts, lambda faults: faults < bound)
    FROM (SELECT *, list_avg(counts) + 2 * list_stddev_samp(counts) - 1e-10 AS bound FROM clipping)
    WHERE list_max(counts) >= bound AND list_max(counts) > list_min(counts)
)
SELECT vehicle_id, component, months_observed, rounds,
       months_observed - len(counts) AS months_removed,
       list_avg(counts) AS avg_faults,
       list_stddev_samp(counts) AS stddev_faults
FROM clipping
QUALIFY rounds = max(rounds) OVER (PARTITION BY vehicle_id, component)
