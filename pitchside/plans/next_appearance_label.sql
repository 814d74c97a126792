-- Appearances labelled with the points of the player's next appearance in the season.
WITH staged AS (
SELECT
    name AS player_name,
    element AS player_id,
    position,
    team AS team_name,
    season,
    GW AS gameweek,
    fixture AS fixture_id,
    opponent_team,
    CASE WHEN was_home THEN 'home' WHEN NOT was_home THEN 'away' ELSE 'unknown' END AS home_away,
    kickoff_time,
    COALESCE(minutes, 0)::BIGINT AS minutes,
    COALESCE(total_points, 0)::BIGINT AS total_points,
    COALESCE(goals_scored, 0)::BIGINT AS goals_scored,
    COALESCE(assists, 0)::BIGINT AS assists,
    COALESCE(clean_sheets, 0)::BIGINT AS clean_sheets,
    COALESCE(goals_conceded, 0)::BIGINT AS goals_conceded,
    COALESCE(own_goals, 0)::BIGINT AS own_goals,
    COALESCE(penalties_saved, 0)::BIGINT AS penalties_saved,
    COALESCE(penalties_missed, 0)::BIGINT AS penalties_missed,
    COALESCE(yellow_cards, 0)::BIGINT AS yellow_cards,
    COALESCE(red_cards, 0)::BIGINT AS red_cards,
    COALESCE(saves, 0)::BIGINT AS saves,
    COALESCE(bonus, 0)::BIGINT AS bonus,
    COALESCE(bps, 0)::BIGINT AS bps,
    COALESCE(influence, 0)::DOUBLE AS influence,
    COALESCE(creativity, 0)::DOUBLE AS creativity,
    COALESCE(threat, 0)::DOUBLE AS threat,
    COALESCE(ict_index, 0)::DOUBLE AS ict_index,
    value AS player_value,
    selected AS ownership_percent,
    transfers_in,
    transfers_out,
    transfers_balance,
    team_h_score,
    team_a_score,
    COALESCE(minutes > 90, FALSE) AS has_invalid_minutes,
    COALESCE(total_points < 0, FALSE) AS has_negative_points,
    CASE
        WHEN COALESCE(minutes, 0) >= 60 THEN 'full_game'
        WHEN COALESCE(minutes, 0) >= 30 THEN 'parital_game'
        WHEN COALESCE(minutes, 0) > 15 THEN 'brief_appearance'
        ELSE 'no_appearance'
    END AS appearance_type,
    CASE
        WHEN (was_home AND team_h_score > team_a_score) OR (NOT was_home AND team_a_score > team_h_score) THEN 'win'
        WHEN team_h_score = team_a_score THEN 'draw'
        ELSE 'loss'
    END AS match_result
FROM player_gameweeks
WHERE name IS NOT NULL AND position IS NOT NULL AND team IS NOT NULL AND GW IS NOT NULL AND season IS NOT NULL

),
apps AS (SELECT * FROM staged WHERE appearance_type <> 'no_appearance'),
formed AS (
    SELECT
        *,
        AVG(total_points) OVER w5 AS avg_points_5gw,
        AVG(minutes) OVER w5 AS avg_minutes_5gw,
        AVG(goals_scored) OVER w5 AS avg_goals_5gw,
        AVG(assists) OVER w5 AS avg_assists_5gw,
        AVG(total_points) OVER w3 AS avg_points_3gw,
        SUM(total_points) OVER wall AS season_points_to_date,
        SUM(minutes) OVER wall AS season_minutes_to_date,
        COUNT(*) OVER wall AS games_played_to_date,
        STDDEV_SAMP(total_points) OVER w5 AS points_stddev_5gw,
        AVG(CASE WHEN total_points <= 2 THEN 1 ELSE 0 END) OVER w5 AS blank_rate_5gw,
        AVG(CASE WHEN total_points >= 10 THEN 1 ELSE 0 END) OVER w5 AS big_haul_rate_5gw,
        CASE WHEN minutes > 0 THEN total_points / minutes * 90 ELSE 0 END AS points_per_90min,
        LEAD(total_points) OVER wp AS next_gw_points
    FROM apps
    WINDOW
        wp AS (PARTITION BY player_name, season ORDER BY gameweek ASC NULLS LAST, kickoff_time ASC NULLS LAST, fixture_id ASC NULLS LAST, player_id ASC NULLS LAST, total_points ASC NULLS LAST, minutes ASC NULLS LAST, goals_scored ASC NULLS LAST, assists ASC NULLS LAST, home_away ASC NULLS LAST, match_result ASC NULLS LAST, team_name ASC NULLS LAST, position ASC NULLS LAST, player_value ASC NULLS LAST, ownership_percent ASC NULLS LAST),
        w5 AS (PARTITION BY player_name, season ORDER BY gameweek ASC NULLS LAST, kickoff_time ASC NULLS LAST, fixture_id ASC NULLS LAST, player_id ASC NULLS LAST, total_points ASC NULLS LAST, minutes ASC NULLS LAST, goals_scored ASC NULLS LAST, assists ASC NULLS LAST, home_away ASC NULLS LAST, match_result ASC NULLS LAST, team_name ASC NULLS LAST, position ASC NULLS LAST, player_value ASC NULLS LAST, ownership_percent ASC NULLS LAST ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
        w3 AS (PARTITION BY player_name, season ORDER BY gameweek ASC NULLS LAST, kickoff_time ASC NULLS LAST, fixture_id ASC NULLS LAST, player_id ASC NULLS LAST, total_points ASC NULLS LAST, minutes ASC NULLS LAST, goals_scored ASC NULLS LAST, assists ASC NULLS LAST, home_away ASC NULLS LAST, match_result ASC NULLS LAST, team_name ASC NULLS LAST, position ASC NULLS LAST, player_value ASC NULLS LAST, ownership_percent ASC NULLS LAST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
        wall AS (PARTITION BY player_name, season ORDER BY gameweek ASC NULLS LAST, kickoff_time ASC NULLS LAST, fixture_id ASC NULLS LAST, player_id ASC NULLS LAST, total_points ASC NULLS LAST, minutes ASC NULLS LAST, goals_scored ASC NULLS LAST, assists ASC NULLS LAST, home_away ASC NULLS LAST, match_result ASC NULLS LAST, team_name ASC NULLS LAST, position ASC NULLS LAST, player_value ASC NULLS LAST, ownership_percent ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT
    player_name, season, gameweek, player_id, fixture_id, avg_points_5gw,
    games_played_to_date::BIGINT AS games_played_to_date, next_gw_points
FROM formed
WHERE games_played_to_date >= 3 AND next_gw_points IS NOT NULL AND gameweek <= 37
