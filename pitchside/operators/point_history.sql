-- Versions of each match's points: a revision starts one if none that arrived by then beats it.
WITH once AS (
    SELECT * FROM player_gameweeks
    QUALIFY ROW_NUMBER() OVER (PARTITION BY element, fixture ORDER BY source_file NOT LIKE '%merged_gw.csv', source_file) = 1
),
messages AS (SELECT DISTINCT ON (revision_id) * FROM point_revisions),
winners AS (
    SELECT * FROM messages m
    WHERE NOT EXISTS (
        SELECT 1 FROM messages q
        WHERE q.element = m.element AND q.fixture = m.fixture AND q.received_at <= m.received_at
          AND (q.revision, q.revised_at, q.revision_id) > (m.revision, m.revised_at, m.revision_id)
    )
),
versions AS (
    SELECT element, fixture, NULL::TIMESTAMPTZ AS valid_from, NULL::BIGINT AS revision_id, FALSE AS deleted,
           minutes, total_points, bonus, bps
    FROM once
    UNION ALL
    SELECT w.element, w.fixture, w.received_at, w.revision_id, w.op = 'delete',
           CASE WHEN w.op <> 'delete' THEN COALESCE(w.minutes, o.minutes) END,
           CASE WHEN w.op <> 'delete' THEN COALESCE(w.total_points, o.total_points) END,
           CASE WHEN w.op <> 'delete' THEN COALESCE(w.bonus, o.bonus) END,
           CASE WHEN w.op <> 'delete' THEN COALESCE(w.bps, o.bps) END
    FROM winners w JOIN once o USING (element, fixture)
)
SELECT element, fixture,
       ROW_NUMBER() OVER history - 1 AS version,
       valid_from::TIMESTAMP AS valid_from,
       (LEAD(valid_from) OVER history)::TIMESTAMP AS valid_to,
       revision_id, deleted, minutes, total_points, bonus, bps
FROM versions
WINDOW history AS (PARTITION BY element, fixture ORDER BY valid_from NULLS FIRST)
