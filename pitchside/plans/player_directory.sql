-- One clean name per player id: the one of most fixtures.
WITH named AS (
    SELECT league, season, element, fixture, name, TRIM(REGEXP_REPLACE(NFC_NORMALIZE(name), ' +', ' ', 'g'), ' ') AS clean
    FROM player_gameweeks
),
votes AS (SELECT league, season, element, clean, COUNT(DISTINCT fixture) AS fixtures FROM named WHERE clean IS NOT NULL GROUP BY ALL),
chosen AS (
    SELECT * FROM votes
    QUALIFY ROW_NUMBER() OVER (PARTITION BY league, season, element ORDER BY fixtures DESC, clean) = 1
),
players AS (
    SELECT n.league, n.season, n.element, c.clean AS player_name, LOWER(c.clean) AS same, COUNT(DISTINCT n.name)::BIGINT AS name_variants
    FROM named n LEFT JOIN chosen c ON (n.league, n.season, n.element) = (c.league, c.season, c.element)
    GROUP BY n.league, n.season, n.element, c.clean
)
SELECT league, season, element, player_name, name_variants,
       CASE WHEN same IS NULL THEN 0 ELSE COUNT(*) OVER (PARTITION BY league, season, same) - 1 END AS namesakes,
       CASE WHEN same IS NULL THEN 0
            ELSE (SELECT COUNT(DISTINCT q.season) FROM players q WHERE q.league = p.league AND q.same = p.same) END AS seasons_seen
FROM players p
