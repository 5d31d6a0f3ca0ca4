SELECT coalesce(report.table_name, 'all') AS table_name,
       count(*) AS rules_evaluated,
       count(*) FILTER (report.passed) AS rules_passed,
       sum(violations)::BIGINT AS violations,
       bool_and(report.passed) AS passed
FROM {{contract_suites}} AS report
GROUP BY ROLLUP (report.table_name)
