SELECT 'failure_forecast' AS panel, row_count FROM {{_forecast_size}}
UNION ALL SELECT 'filter_domain', count(*) FROM {{filter_domain}}
UNION ALL SELECT 'headline_kpis', count(*) FROM {{headline_kpis}}
UNION ALL SELECT 'monthly_fault_trend', count(*) FROM {{monthly_fault_trend}}
UNION ALL SELECT 'severity_breakdown', count(*) FROM {{severity_breakdown}}
UNION ALL SELECT 'faults_by_component', count(*) FROM {{faults_by_component}}
UNION ALL SELECT 'mttr_by_component', count(*) FROM {{mttr_by_component}}
UNION ALL SELECT 'top_vehicles', count(*) FROM {{top_vehicles}}
UNION ALL SELECT 'recent_severe_faults', count(*) FROM {{recent_severe_faults}}
UNION ALL SELECT 'battery_soh_trend', count(*) FROM {{battery_soh_trend}}
UNION ALL SELECT 'alert_summary', count(*) FROM {{alert_summary}}
UNION ALL SELECT 'top_anomalies', count(*) FROM {{top_anomalies}}
UNION ALL SELECT 'alert_table', count(*) FROM {{alert_table}}
UNION ALL SELECT 'repair_costs', count(*) FROM {{repair_costs}}
UNION ALL SELECT 'cost_kpis', count(*) FROM {{cost_kpis}}
UNION ALL SELECT 'cost_by_component', count(*) FROM {{cost_by_component}}
UNION ALL SELECT 'cost_by_root_cause', count(*) FROM {{cost_by_root_cause}}
UNION ALL SELECT 'monthly_repair_spend', count(*) FROM {{monthly_repair_spend}}
UNION ALL SELECT 'parts_labor_split', count(*) FROM {{parts_labor_split}}
UNION ALL SELECT 'cost_by_service_center', count(*) FROM {{cost_by_service_center}}
