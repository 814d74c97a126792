-- Squad size, gameweeks with rows and mean player points per team and season, from raw rows.
SELECT
    team AS team_name,
    season,
    COUNT(DISTINCT name)::BIGINT AS squad_size,
    COUNT(DISTINCT GW)::BIGINT AS gameweeks_played,
    AVG(total_points)::DOUBLE AS avg_team_points
FROM player_gameweeks
WHERE team IS NOT NULL
GROUP BY team, season
