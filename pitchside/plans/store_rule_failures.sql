-- Every raw row breaking a source rule, tagged with the rule.
SELECT 'not_null_name' AS rule, element, name, position, team, season, GW, fixture, minutes, source_file FROM player_gameweeks WHERE name IS NULL
UNION ALL SELECT 'not_null_position', element, name, position, team, season, GW, fixture, minutes, source_file FROM player_gameweeks WHERE position IS NULL
UNION ALL SELECT 'not_null_team', element, name, position, team, season, GW, fixture, minutes, source_file FROM player_gameweeks WHERE team IS NULL
UNION ALL SELECT 'not_null_GW', element, name, position, team, season, GW, fixture, minutes, source_file FROM player_gameweeks WHERE GW IS NULL
UNION ALL SELECT 'accepted_values_position', element, name, position, team, season, GW, fixture, minutes, source_file FROM player_gameweeks WHERE position NOT IN ('GK', 'DEF', 'MID', 'FWD')
UNION ALL SELECT 'accepted_range_GW', element, name, position, team, season, GW, fixture, minutes, source_file FROM player_gameweeks WHERE GW < 1 OR GW > 38
UNION ALL SELECT 'accepted_range_minutes', element, name, position, team, season, GW, fixture, minutes, source_file FROM player_gameweeks WHERE minutes < 0 OR minutes > 90
