-- Each appearance against its season-gameweek-position cohort.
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
)
SELECT
    player_name, season, gameweek, position, player_id, fixture_id, total_points, minutes,
    avg_position_points, max_position_points, avg_position_minutes, players_in_position,
    median_position_points, p75_position_points, p90_position_points,
    points_percentile_in_position, minutes_percentile_in_position
FROM ranked
