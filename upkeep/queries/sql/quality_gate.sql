WITH report AS (
    SELECT 'raw_checks' AS name, * FROM {{raw_checks}}
    UNION ALL SELECT 'contract_suites', * FROM {{contract_suites}}
    UNION ALL SELECT 'model_tests', * FROM {{model_tests}}
)
SELECT coalesce(name, 'all') AS suite,
       count(*) AS rules_evaluated,
       count(*) FILTER (report.passed) AS rules_passed,
       sum(violations)::BIGINT AS violations,
       bool_and(report.passed) AS passed
FROM report
GROUP BY ROLLUP (name)
