-- Distinct opponent ids overall, at home and away, per team and season.
SELECT season, team,
       COUNT(DISTINCT opponent_team)::BIGINT AS different_opponents,
       COUNT(DISTINCT opponent_team) FILTER (WHERE was_home)::BIGINT AS home_opponents,
       COUNT(DISTINCT opponent_team) FILTER (WHERE NOT was_home)::BIGINT AS away_opponents
FROM player_gameweeks
WHERE opponent_team IS NOT NULL
GROUP BY season, team
