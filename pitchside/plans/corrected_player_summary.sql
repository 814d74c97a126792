-- Season summaries per player and team after the correction feed.
WITH revs AS (
    SELECT DISTINCT * FROM point_revisions
),
winners AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY element, fixture ORDER BY revision DESC, revised_at DESC, revision_id DESC) AS rn
        FROM revs
    ) WHERE rn = 1
),
corrected AS (
    SELECT r.element, r.name, r.position, r.team, r.league, r.season, r.GW, r.fixture, r.opponent_team, r.was_home, r.kickoff_time, COALESCE(w.minutes, r.minutes) AS minutes, COALESCE(w.total_points, r.total_points) AS total_points, r.goals_scored, r.assists, r.clean_sheets, r.goals_conceded, r.own_goals, r.penalties_saved, r.penalties_missed, r.yellow_cards, r.red_cards, r.saves, COALESCE(w.bonus, r.bonus) AS bonus, COALESCE(w.bps, r.bps) AS bps, r.influence, r.creativity, r.threat, r.ict_index, r.value, r.selected, r.transfers_in, r.transfers_out, r.transfers_balance, r.team_h_score, r.team_a_score, r.source_file, r.loaded_at
    FROM player_gameweeks r
    LEFT JOIN winners w ON r.element = w.element AND r.fixture = w.fixture
    WHERE w.op IS NULL OR w.op <> 'delete'
),
staged AS (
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
FROM corrected
WHERE name IS NOT NULL AND position IS NOT NULL AND team IS NOT NULL AND GW IS NOT NULL AND season IS NOT NULL

),
apps AS (SELECT * FROM staged WHERE appearance_type <> 'no_appearance')
SELECT player_name, position, season, team_name,
    COUNT(*)::BIGINT AS games_played,
    SUM(total_points)::BIGINT AS total_points,
    AVG(total_points)::DOUBLE AS avg_points_per_game,
    COUNT(*) FILTER (WHERE total_points <= 2)::BIGINT AS blanks,
    COUNT(*) FILTER (WHERE total_points >= 10)::BIGINT AS big_hauls,
    COUNT(*) FILTER (WHERE total_points >= 15)::BIGINT AS huge_hauls
FROM apps
GROUP BY player_name, position, season, team_name
