-- Out-of-range gameweeks and minutes per column and value.
SELECT 'GW' AS column_name, GW AS bad_value, COUNT(*)::BIGINT AS rows
FROM player_gameweeks WHERE GW < 1 OR GW > 38 GROUP BY GW
UNION ALL
SELECT 'minutes', minutes, COUNT(*)::BIGINT
FROM player_gameweeks WHERE minutes < 0 OR minutes > 90 GROUP BY minutes
