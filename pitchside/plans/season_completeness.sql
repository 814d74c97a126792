-- Rows, first and last gameweek and distinct gameweeks per season.
SELECT season, COUNT(*)::BIGINT AS rows, MIN(GW) AS first_gw, MAX(GW) AS last_gw,
       COUNT(DISTINCT GW)::BIGINT AS distinct_gws
FROM player_gameweeks
GROUP BY season
