-- Non-null counts of key features and their shares.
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
),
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
),
cohorts AS (
    SELECT
        season, gameweek, position,
        AVG(total_points)::DOUBLE AS avg_position_points,
        MAX(total_points)::BIGINT AS max_position_points,
        AVG(minutes)::DOUBLE AS avg_position_minutes,
        COUNT(*)::BIGINT AS players_in_position,
        QUANTILE_CONT(total_points, 0.5)::DOUBLE AS median_position_points,
        QUANTILE_CONT(total_points, 0.75)::DOUBLE AS p75_position_points,
        QUANTILE_CONT(total_points, 0.9)::DOUBLE AS p90_position_points
    FROM apps
    GROUP BY season, gameweek, position
),
ranked AS (
    SELECT
        a.*,
        c.avg_position_points, c.max_position_points, c.avg_position_minutes, c.players_in_position,
        c.median_position_points, c.p75_position_points, c.p90_position_points,
        PERCENT_RANK() OVER (PARTITION BY a.season, a.gameweek, a.position ORDER BY a.total_points DESC)::DOUBLE AS points_percentile_in_position,
        PERCENT_RANK() OVER (PARTITION BY a.season, a.gameweek, a.position ORDER BY a.minutes DESC)::DOUBLE AS minutes_percentile_in_position
    FROM apps a
    JOIN cohorts c USING (season, gameweek, position)
),
features AS (
    SELECT f.*, r.points_percentile_in_position, r.avg_position_points,
           t.team_form_5gw, t.attack_strength_5gw, t.defense_weakness_5gw
    FROM formed f
    LEFT JOIN (SELECT DISTINCT season, gameweek, position, total_points, points_percentile_in_position, avg_position_points FROM ranked) r
        USING (season, gameweek, position, total_points)
    LEFT JOIN team t USING (team_name, season, gameweek, home_away, match_result)
    WHERE f.games_played_to_date >= 3 AND f.next_gw_points IS NOT NULL AND f.gameweek <= 37
),
feat AS (
SELECT
    player_name, season, gameweek, position, team_name, next_gw_points,
    total_points AS current_points, minutes AS current_minutes,
    goals_scored AS current_goals_scored, assists AS current_assists,
    avg_points_5gw, avg_points_3gw, avg_minutes_5gw,
    (season_points_to_date / games_played_to_date)::DOUBLE AS season_avg_points,
    (season_minutes_to_date / games_played_to_date)::DOUBLE AS season_avg_minutes,
    COALESCE(points_stddev_5gw, 0)::DOUBLE AS consistency_score,
    COALESCE(blank_rate_5gw, 0)::DOUBLE AS blank_rate,
    COALESCE(big_haul_rate_5gw, 0)::DOUBLE AS big_haul_rate,
    COALESCE(points_per_90min, 0)::DOUBLE AS points_per_90,
    games_played_to_date::BIGINT AS games_played_to_date,
    COALESCE(team_form_5gw, 0)::DOUBLE AS team_form,
    COALESCE(attack_strength_5gw, 0)::DOUBLE AS team_attack,
    COALESCE(defense_weakness_5gw, 0)::DOUBLE AS team_defense_weakness,
    COALESCE(points_percentile_in_position, 0.5)::DOUBLE AS position_percentile,
    COALESCE(avg_position_points, 2)::DOUBLE AS avg_position_points,
    COALESCE(player_value::DOUBLE, 5.0) AS player_value,
    COALESCE(ownership_percent::DOUBLE, 0.5) AS ownership_pct,
    (CASE WHEN minutes = 0 THEN 1 ELSE 0 END)::INTEGER AS was_benched,
    (CASE WHEN appearance_type = 'full_game' THEN 1 ELSE 0 END)::INTEGER AS played_full_game,
    (CASE WHEN home_away = 'home' THEN 1 ELSE 0 END)::INTEGER AS is_home,
    (CASE WHEN avg_points_3gw > avg_points_5gw THEN 1 ELSE 0 END)::INTEGER AS improving_form,
    (CASE WHEN ROUND(points_stddev_5gw, 9) < 2.0 THEN 1 ELSE 0 END)::INTEGER AS consistent_performer,
    (CASE WHEN avg_points_5gw > 0 THEN player_value / avg_points_5gw ELSE 999 END)::DOUBLE AS value_per_point,
    (CASE
        WHEN position = 'GK' AND avg_points_5gw > 3 THEN 1
        WHEN position = 'DEF' AND avg_points_5gw > 4 THEN 1
        WHEN position = 'MID' AND avg_points_5gw > 4 THEN 1
        WHEN position = 'FWD' AND avg_points_5gw > 5 THEN 1
        ELSE 0 END)::INTEGER AS above_position_threshold,
    (CASE position WHEN 'GK' THEN 1 WHEN 'DEF' THEN 2 WHEN 'MID' THEN 3 WHEN 'FWD' THEN 4 ELSE 0 END)::INTEGER AS position_encoded,
    player_id, fixture_id
FROM features
)
SELECT COUNT(*)::BIGINT AS total,
       COUNT(avg_points_5gw)::BIGINT AS has_form, COUNT(avg_points_5gw) * 100.0 / COUNT(*) AS has_form_pct,
       COUNT(team_form)::BIGINT AS has_team_form, COUNT(team_form) * 100.0 / COUNT(*) AS has_team_form_pct,
       COUNT(position_percentile)::BIGINT AS has_position_rank, COUNT(position_percentile) * 100.0 / COUNT(*) AS has_position_rank_pct,
       COUNT(*) FILTER (WHERE avg_points_5gw > 0)::BIGINT AS positive_form,
       COUNT(*) FILTER (WHERE avg_points_5gw > 0) * 100.0 / COUNT(*) AS positive_form_pct,
       COUNT(*) FILTER (WHERE games_played_to_date >= 5)::BIGINT AS enough_games,
       COUNT(*) FILTER (WHERE games_played_to_date >= 5) * 100.0 / COUNT(*) AS enough_games_pct
FROM feat
