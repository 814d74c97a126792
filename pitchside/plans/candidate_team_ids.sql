-- Alphabetical id guess per team beside the opponent ids its rows show.
WITH teams AS (
    SELECT DISTINCT league, season, team FROM player_gameweeks WHERE team IS NOT NULL
),
numbered AS (
    SELECT league, season, team,
           ROW_NUMBER() OVER (PARTITION BY league, season ORDER BY team COLLATE "C")::BIGINT AS expected_team_id
    FROM teams
),
seen AS (
    SELECT league, season, team, COUNT(DISTINCT opponent_team) AS opponent_ids_seen,
           MIN(opponent_team) AS min_opp_id, MAX(opponent_team) AS max_opp_id
    FROM player_gameweeks
    WHERE opponent_team IS NOT NULL AND team IS NOT NULL
    GROUP BY league, season, team
)
SELECT n.league, n.season, n.team AS team_name, n.expected_team_id,
       COALESCE(s.opponent_ids_seen, 0)::BIGINT AS opponent_ids_seen, s.min_opp_id, s.max_opp_id
FROM numbered n
LEFT JOIN seen s ON n.league = s.league AND n.season = s.season AND n.team = s.team
