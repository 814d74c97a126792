-- Distinct opponent ids, their range and the rows carrying one, per season.
SELECT season, COUNT(DISTINCT opponent_team)::BIGINT AS unique_opponents, MIN(opponent_team) AS min_id,
       MAX(opponent_team) AS max_id, COUNT(*)::BIGINT AS total_records
FROM player_gameweeks
WHERE opponent_team IS NOT NULL
GROUP BY season
