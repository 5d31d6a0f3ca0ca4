SELECT coalesce(sum(cost), 0)::DECIMAL(18, 2) AS total_spend,
       avg(cost) AS avg_cost,
       count(*) FILTER (warranty_claim) AS warranty_claims,
       coalesce(sum(cost) FILTER (warranty_claim), 0)::DECIMAL(18, 2) AS warranty_savings
FROM {{_selected_repairs}}
