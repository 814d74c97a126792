-- Distinct opponent ids faced, lowest, highest and the sorted id list, per team and season.
WITH pairs AS (
    SELECT DISTINCT season, team, opponent_team FROM player_gameweeks WHERE opponent_team IS NOT NULL
)
SELECT season, team AS team_name,
       COUNT(*)::BIGINT AS unique_opponents_faced,
       MIN(opponent_team) AS lowest_opponent_id,
       MAX(opponent_team) AS highest_opponent_id,
       STRING_AGG(CAST(opponent_team AS VARCHAR), ', ' ORDER BY opponent_team) AS opponent_ids
FROM pairs
GROUP BY season, team
