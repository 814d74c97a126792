-- Seasons rebuilt from gameweek files keep the first row per name, gameweek and season.
WITH flagged AS (
    SELECT *, regexp_matches(source_file, '/gw[0-9]+\.csv$') AS gw_file FROM player_gameweeks
),
rebuilt AS (
    SELECT season FROM flagged GROUP BY season HAVING BOOL_OR(gw_file)
),
ranked AS (
    SELECT *,
           ROW_NUMBER() OVER (
               PARTITION BY name, GW, season
               ORDER BY gw_file, kickoff_time ASC NULLS LAST, fixture ASC NULLS LAST, element ASC NULLS LAST, element ASC NULLS FIRST, name ASC NULLS FIRST, position ASC NULLS FIRST, team ASC NULLS FIRST, league ASC NULLS FIRST, season ASC NULLS FIRST, GW ASC NULLS FIRST, fixture ASC NULLS FIRST, opponent_team ASC NULLS FIRST, was_home ASC NULLS FIRST, kickoff_time ASC NULLS FIRST, minutes ASC NULLS FIRST, total_points ASC NULLS FIRST, goals_scored ASC NULLS FIRST, assists ASC NULLS FIRST, clean_sheets ASC NULLS FIRST, goals_conceded ASC NULLS FIRST, own_goals ASC NULLS FIRST, penalties_saved ASC NULLS FIRST, penalties_missed ASC NULLS FIRST, yellow_cards ASC NULLS FIRST, red_cards ASC NULLS FIRST, saves ASC NULLS FIRST, bonus ASC NULLS FIRST, bps ASC NULLS FIRST, influence ASC NULLS FIRST, creativity ASC NULLS FIRST, threat ASC NULLS FIRST, ict_index ASC NULLS FIRST, value ASC NULLS FIRST, selected ASC NULLS FIRST, transfers_in ASC NULLS FIRST, transfers_out ASC NULLS FIRST, transfers_balance ASC NULLS FIRST, team_h_score ASC NULLS FIRST, team_a_score ASC NULLS FIRST, source_file ASC NULLS FIRST, loaded_at ASC NULLS FIRST
           ) AS rn
    FROM flagged
    WHERE season IN (SELECT season FROM rebuilt)
)
SELECT element, name, position, team, league, season, GW, fixture, opponent_team, was_home, kickoff_time, minutes, total_points, goals_scored, assists, clean_sheets, goals_conceded, own_goals, penalties_saved, penalties_missed, yellow_cards, red_cards, saves, bonus, bps, influence, creativity, threat, ict_index, value, selected, transfers_in, transfers_out, transfers_balance, team_h_score, team_a_score, source_file, loaded_at FROM flagged WHERE season NOT IN (SELECT season FROM rebuilt)
UNION ALL
SELECT element, name, position, team, league, season, GW, fixture, opponent_team, was_home, kickoff_time, minutes, total_points, goals_scored, assists, clean_sheets, goals_conceded, own_goals, penalties_saved, penalties_missed, yellow_cards, red_cards, saves, bonus, bps, influence, creativity, threat, ict_index, value, selected, transfers_in, transfers_out, transfers_balance, team_h_score, team_a_score, source_file, loaded_at FROM ranked WHERE rn = 1
