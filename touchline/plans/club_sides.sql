-- Each transfer once per club involved; a move to the same club is only "in".
SELECT transfer_id, to_club_id AS club_id, 'in' AS direction FROM transfers WHERE to_club_id IS NOT NULL
UNION ALL
SELECT transfer_id, from_club_id, 'out' FROM transfers
WHERE from_club_id IS NOT NULL AND (to_club_id IS NULL OR from_club_id <> to_club_id)
