-- Player-row counts per season, team, opponent id and venue.
SELECT season, team, opponent_team, was_home, COUNT(*)::BIGINT AS occurrences
FROM player_gameweeks
WHERE opponent_team IS NOT NULL
GROUP BY season, team, opponent_team, was_home
