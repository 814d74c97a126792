-- Failures, severity and status of the seven declared source rules.
WITH counts AS (
    SELECT
        COUNT(*) FILTER (WHERE name IS NULL) AS not_null_name,
        COUNT(*) FILTER (WHERE position IS NULL) AS not_null_position,
        COUNT(*) FILTER (WHERE team IS NULL) AS not_null_team,
        COUNT(*) FILTER (WHERE GW IS NULL) AS not_null_GW,
        COUNT(DISTINCT position) FILTER (WHERE position NOT IN ('GK', 'DEF', 'MID', 'FWD')) AS accepted_values_position,
        COUNT(*) FILTER (WHERE GW < 1 OR GW > 38) AS accepted_range_GW,
        COUNT(*) FILTER (WHERE minutes < 0 OR minutes > 90) AS accepted_range_minutes
    FROM player_gameweeks
),
rules AS (
    SELECT 'not_null_name' AS rule, 'name' AS column_name, 'error' AS severity, not_null_name AS failures FROM counts
    UNION ALL SELECT 'not_null_position', 'position', 'error', not_null_position FROM counts
    UNION ALL SELECT 'not_null_team', 'team', 'error', not_null_team FROM counts
    UNION ALL SELECT 'not_null_GW', 'GW', 'error', not_null_GW FROM counts
    UNION ALL SELECT 'accepted_values_position', 'position', 'error', accepted_values_position FROM counts
    UNION ALL SELECT 'accepted_range_GW', 'GW', 'error', accepted_range_GW FROM counts
    UNION ALL SELECT 'accepted_range_minutes', 'minutes', 'warn', accepted_range_minutes FROM counts
)
SELECT rule, column_name, severity, failures::BIGINT AS failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM rules
