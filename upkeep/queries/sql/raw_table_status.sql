SELECT table_name, row_count,
       count(*) FILTER (NOT passed) AS failed_checks,
       sum(violations)::BIGINT AS violations,
       (SELECT bool_and(passed) FROM {{raw_checks}}) AS all_passed
FROM {{_raw_sizes}}
JOIN {{raw_checks}} USING (table_name)
GROUP BY table_name, row_count
