-- Rows, sorted season list, distinct players and gameweek range of the raw table.
SELECT
    COUNT(*)::BIGINT AS rows,
    (SELECT STRING_AGG(season, ', ' ORDER BY season) FROM (SELECT DISTINCT season FROM player_gameweeks WHERE season IS NOT NULL)) AS season_list,
    COUNT(DISTINCT name)::BIGINT AS unique_players,
    MIN(GW) AS min_gw,
    MAX(GW) AS max_gw
FROM player_gameweeks
