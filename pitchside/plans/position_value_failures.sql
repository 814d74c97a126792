-- Position labels outside the accepted list, with their row counts.
SELECT position, COUNT(*)::BIGINT AS rows
FROM player_gameweeks
WHERE position NOT IN ('GK', 'DEF', 'MID', 'FWD')
GROUP BY position
