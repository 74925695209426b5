-- Distinct players signed and moves per destination club.
SELECT to_club_id, count(DISTINCT player_id) AS signings, count(*) AS moves
FROM transfers
WHERE to_club_id IS NOT NULL AND player_id IS NOT NULL
GROUP BY to_club_id
