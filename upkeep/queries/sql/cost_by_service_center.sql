SELECT service_center,
       count(cost) AS total_repairs,
       coalesce(sum(cost), 0)::DECIMAL(18, 2) AS total_cost,
       avg(cost) AS avg_cost,
       count(*) FILTER (warranty_claim) AS warranty_claims
FROM {{_selected_repairs}}
WHERE service_center IS NOT NULL
GROUP BY ALL
ORDER BY total_cost DESC, service_center
