SELECT * EXCLUDE (loaded_at, cost, period_month) RENAME (warranty_claim AS is_warranty_claim)
FROM {{_valid_repairs}}
