-- How many raw rows carry an opponent id, and the count and range of ids.
SELECT
    COUNT(*)::BIGINT AS total_records,
    COUNT(opponent_team)::BIGINT AS records_with_opponent,
    COUNT(opponent_team) * 100.0 / COUNT(*) AS coverage_pct,
    COUNT(DISTINCT opponent_team)::BIGINT AS unique_opponent_values,
    MIN(opponent_team) AS min_opponent_id,
    MAX(opponent_team) AS max_opponent_id
FROM player_gameweeks
