-- Per distinct revision: copies, outcome and whether it arrived after a revision that beats it.
WITH copies AS (
    SELECT revision_id, COUNT(*)::BIGINT AS copies, ANY_VALUE(element) AS element, ANY_VALUE(fixture) AS fixture,
           ANY_VALUE(revision) AS revision, ANY_VALUE(revised_at) AS revised_at, ANY_VALUE(received_at) AS received_at
    FROM point_revisions GROUP BY revision_id
),
ranked AS (
    SELECT *,
           ROW_NUMBER() OVER (PARTITION BY element, fixture ORDER BY revision DESC, revised_at DESC, revision_id DESC) = 1 AS winner,
           EXISTS (
               SELECT 1 FROM copies o
               WHERE o.element = c.element AND o.fixture = c.fixture
                 AND (o.revision, o.revised_at, o.revision_id) > (c.revision, c.revised_at, c.revision_id)
                 AND o.received_at < c.received_at
           ) AS arrived_late
    FROM copies c
),
present AS (SELECT DISTINCT element, fixture FROM player_gameweeks)
SELECT r.revision_id, r.element, r.fixture, r.copies,
       CASE WHEN p.element IS NULL THEN 'orphan' WHEN r.winner THEN 'applied' ELSE 'superseded' END AS outcome,
       r.arrived_late
FROM ranked r
LEFT JOIN present p ON r.element = p.element AND r.fixture = p.fixture
