SELECT (row_number() OVER (ORDER BY count(*) DESC, vehicle_id))::INTEGER AS rank_no,
       vehicle_id,
       count(*) AS faults
FROM {{_selected_faults}}
WHERE vehicle_id IS NOT NULL
GROUP BY vehicle_id
ORDER BY rank_no
LIMIT 10
