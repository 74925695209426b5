-- Per pair of clubs that traded, the highest-fee transfer (NULL fees last, then lowest id).
SELECT club_a, club_b, transfer_id, player_name, transfer_fee, transfer_date, transfer_season,
       from_club_id, to_club_id, from_club_name, to_club_name
FROM (
    SELECT *, least(from_club_id, to_club_id) AS club_a, greatest(from_club_id, to_club_id) AS club_b,
           row_number() OVER (PARTITION BY least(from_club_id, to_club_id), greatest(from_club_id, to_club_id)
                              ORDER BY transfer_fee DESC NULLS LAST, transfer_id) AS rn
    FROM transfers
    WHERE from_club_id IS NOT NULL AND to_club_id IS NOT NULL
      AND from_club_id <> 0 AND to_club_id <> 0 AND from_club_id <> to_club_id
)
WHERE rn = 1
