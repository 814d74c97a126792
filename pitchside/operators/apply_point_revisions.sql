-- The raw table after the correction feed: winners applied, deletes removed.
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
)
SELECT * FROM corrected
