-- Each player's dated transfers as consecutive stays at clubs.
SELECT player_id,
       row_number() OVER w AS stay,
       transfer_id,
       to_club_id AS club_id,
       transfer_date AS start_date,
       lead(transfer_date) OVER w AS end_date,
       date_diff('day', transfer_date, lead(transfer_date) OVER w) AS days,
       lead(from_club_id) OVER w = to_club_id AS unbroken
FROM transfers
WHERE player_id IS NOT NULL AND transfer_date IS NOT NULL
WINDOW w AS (PARTITION BY player_id ORDER BY transfer_date, transfer_id)
