-- Team totals per gameweek, venue and result with rolling form.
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
totals AS (
    SELECT
        team_name, season, gameweek, home_away, match_result,
        COUNT(*)::BIGINT AS players_used,
        SUM(total_points)::BIGINT AS team_total_points,
        SUM(goals_scored)::BIGINT AS team_goals,
        SUM(goals_conceded)::BIGINT AS team_goals_conceded,
        SUM(clean_sheets)::BIGINT AS team_clean_sheets,
        AVG(total_points)::DOUBLE AS avg_player_points
    FROM apps
    GROUP BY team_name, season, gameweek, home_away, match_result
),
team AS (
    SELECT
        *,
        AVG(team_total_points) OVER t5 AS team_form_5gw,
        AVG(team_goals) OVER t5 AS attack_strength_5gw,
        AVG(team_goals_conceded) OVER t5 AS defense_weakness_5gw,
        AVG(CASE WHEN home_away = 'home' THEN team_total_points END) OVER t10 AS home_form_10gw,
        AVG(CASE WHEN home_away = 'away' THEN team_total_points END) OVER t10 AS away_form_10gw
    FROM totals
    WINDOW
        t5 AS (PARTITION BY team_name, season ORDER BY gameweek, home_away, match_result ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
        t10 AS (PARTITION BY team_name, season ORDER BY gameweek, home_away, match_result ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
)
SELECT
    team_name, season, gameweek, home_away, match_result, players_used, team_total_points, team_goals,
    team_goals_conceded, team_clean_sheets, avg_player_points, team_form_5gw, attack_strength_5gw,
    defense_weakness_5gw, home_form_10gw, away_form_10gw
FROM team
