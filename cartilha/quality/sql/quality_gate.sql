WITH totals AS (
    SELECT
        count(*) AS checks,
        count(*) FILTER (passed) AS passed,
        count(*) FILTER (NOT passed AND severity = 'critical') AS critical_failures,
        count(*) FILTER (NOT passed AND severity = 'warning') AS warnings
    FROM quality_report
)
SELECT
    CASE WHEN critical_failures > 0 THEN 'FAIL' WHEN warnings > 0 THEN 'WARN' ELSE 'PASS' END AS status,
    round(100 * passed / checks, 2) AS score_pct, *, critical_failures = 0 AS released
FROM totals
