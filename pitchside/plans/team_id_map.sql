-- The team behind each opponent id: teams vote for the ids on other teams' rows of their fixtures.
WITH ids AS (SELECT DISTINCT league, season, opponent_team AS team_id FROM player_gameweeks WHERE opponent_team IS NOT NULL),
votes AS (
    SELECT a.league, a.season, b.opponent_team AS team_id, a.team AS team_name, COUNT(DISTINCT a.fixture) AS fixtures
    FROM (SELECT DISTINCT league, season, fixture, team FROM player_gameweeks) a
    JOIN (SELECT DISTINCT league, season, fixture, team, opponent_team FROM player_gameweeks) b USING (league, season, fixture)
    WHERE a.team <> b.team AND b.opponent_team IS NOT NULL
    GROUP BY ALL
),
chosen AS (
    SELECT * FROM votes
    QUALIFY ROW_NUMBER() OVER (PARTITION BY league, season, team_id ORDER BY fixtures DESC, team_name) = 1
)
SELECT i.league, i.season, i.team_id, c.team_name, COALESCE(c.fixtures, 0)::BIGINT AS supporting_fixtures,
       COUNT(DISTINCT p.opponent_team)::BIGINT AS opponents_faced,
       COUNT(DISTINCT p.fixture) FILTER (p.was_home)::BIGINT AS home_fixtures,
       COUNT(DISTINCT p.fixture) FILTER (NOT p.was_home)::BIGINT AS away_fixtures,
       COUNT(DISTINCT p.opponent_team) = 19 AS faces_all_others
FROM ids i
LEFT JOIN chosen c ON i.league = c.league AND i.season = c.season AND i.team_id = c.team_id
LEFT JOIN player_gameweeks p ON p.league = i.league AND p.season = i.season AND p.team = c.team_name
GROUP BY i.league, i.season, i.team_id, c.team_name, c.fixtures
