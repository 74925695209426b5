-- Players moved by the latest-written transfer dated on or after 2025-06-30.
WITH m AS (
    SELECT player_id, arg_max(to_club_id, transfer_id) AS new_club_id, max(transfer_id) AS transfer_id
    FROM transfers
    WHERE player_id IS NOT NULL AND to_club_id IS NOT NULL AND transfer_date >= DATE '2025-06-30'
    GROUP BY player_id
)
SELECT p.player_id, p.current_club_id AS old_club_id, m.new_club_id, m.transfer_id
FROM players p
JOIN m ON m.player_id = p.player_id
