-- Price, ownership, rest and rotation per player and fixture.
WITH once AS (
    SELECT * FROM player_gameweeks
    QUALIFY ROW_NUMBER() OVER (PARTITION BY element, fixture ORDER BY source_file NOT LIKE '%merged_gw.csv', source_file) = 1
),
rows AS (
    SELECT element, fixture, season, NULLIF(value, 0) AS price, selected, COALESCE(minutes, 0) AS played,
           EPOCH(kickoff_time::TIMESTAMPTZ) AS kickoff,
           ROW_NUMBER() OVER (PARTITION BY element, season ORDER BY kickoff_time, fixture) AS n
    FROM once
)
SELECT r.element, r.fixture, r.season,
       r.price - (SELECT MAX_BY(q.price, q.n) FROM rows q WHERE q.element = r.element AND q.season = r.season AND q.n < r.n AND q.price IS NOT NULL) AS price_change,
       r.selected - (SELECT MAX_BY(q.selected, q.n) FROM rows q WHERE q.element = r.element AND q.season = r.season AND q.n < r.n AND q.selected IS NOT NULL) AS ownership_change,
       (r.kickoff - (SELECT MAX_BY(q.kickoff, q.n) FROM rows q WHERE q.element = r.element AND q.season = r.season AND q.n < r.n AND q.played > 0)) / 86400 AS rest_days,
       (SELECT AVG((q.played >= 60)::INT) FROM rows q WHERE q.element = r.element AND q.season = r.season AND q.n BETWEEN r.n - 4 AND r.n) AS full_game_rate_5,
       r.n - COALESCE((SELECT MAX(q.n) FROM rows q WHERE q.element = r.element AND q.season = r.season AND q.n <= r.n AND q.played > 0), 0) AS games_missed
FROM rows r
