-- Rows, distinct players, seasons and season-gameweek keys of the raw table.
SELECT
    COUNT(*)::BIGINT AS total_rows,
    COUNT(DISTINCT name)::BIGINT AS unique_players,
    COUNT(DISTINCT season)::BIGINT AS seasons,
    COUNT(DISTINCT season || '-' || COALESCE(CAST(GW AS VARCHAR), ''))::BIGINT AS unique_gameweeks
FROM player_gameweeks
