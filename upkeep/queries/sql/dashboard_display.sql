WITH figures (panel, item, field, amount) AS (
    SELECT 'headline_kpis', 'all', field, amount
    FROM (SELECT COLUMNS(* EXCLUDE vehicles)::DOUBLE FROM {{headline_kpis}})
    UNPIVOT INCLUDE NULLS (amount FOR field IN (*))
    UNION ALL
    SELECT 'cost_kpis', 'all', field, amount
    FROM (SELECT COLUMNS(*)::DOUBLE FROM {{cost_kpis}})
    UNPIVOT INCLUDE NULLS (amount FOR field IN (*))
    UNION ALL
    SELECT 'cost_by_service_center', service_center, field, amount
    FROM {{cost_by_service_center}}
    UNPIVOT INCLUDE NULLS (amount FOR field IN (total_cost, avg_cost))
),
rounded AS (
    SELECT *, format('{:,}', round_even(round(amount, 8), 0)::BIGINT) AS whole,
           (round_even(round(amount * 10, 8), 0) / 10)::DECIMAL(18, 1)::VARCHAR AS tenths
    FROM figures
),
levels (panel, item, field, level) AS (
    SELECT 'recent_severe_faults', rank_no::VARCHAR, 'severity', severity
    FROM {{recent_severe_faults}}
    UNION ALL
    SELECT 'alert_table', concat(vehicle_id, '/', component, '/', period_month), 'alert_level',
           alert_level
    FROM {{alert_table}}
)
SELECT panel, item, field,
       CASE WHEN field IN ('total_faults', 'critical_faults', 'warranty_claims') THEN whole
            WHEN field = 'avg_mttr_hours' THEN tenths || ' hrs'
            WHEN field = 'resolution_rate_pct' THEN tenths || '%'
            WHEN field = 'critical_share_pct' THEN tenths || '% of total'
            ELSE '$' || whole END AS display
FROM rounded
UNION ALL
SELECT panel, item, field, if(level = 'critical', '🔴', '🟠') FROM levels
