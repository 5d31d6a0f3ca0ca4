WITH points AS (
    SELECT *,
           date_diff('month', max(period_month) OVER (PARTITION BY vehicle_id), period_month) AS x
    FROM {{telemetry_monthly}}
    WHERE vehicle_id IS NOT NULL AND period_month IS NOT NULL
),
lines AS (
    SELECT vehicle_id,
           count(*) AS months_observed,
           max(period_month) AS last_month,
           regr_slope(avg_battery_soh_pct - 80, x) AS slope_pct_per_month,
           regr_intercept(avg_battery_soh_pct - 80, x) + 80 AS fitted_soh_pct
    FROM points
    GROUP BY ALL
)
SELECT *,
       CASE WHEN fitted_soh_pct <= 80 + 1e-11 THEN 0
            WHEN slope_pct_per_month < -1e-13 THEN (80 - fitted_soh_pct) / slope_pct_per_month
       END AS months_to_threshold
FROM lines
WHERE months_observed >= 6
