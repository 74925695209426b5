-- Per stored club and season text: moves in and out, fees spent and earned, over all transfers.
WITH s AS (
    SELECT to_club_id AS club_id, 'in' AS direction, transfer_season, transfer_fee FROM transfers WHERE to_club_id IS NOT NULL
    UNION ALL
    SELECT from_club_id, 'out', transfer_season, transfer_fee FROM transfers
    WHERE from_club_id IS NOT NULL AND (to_club_id IS NULL OR from_club_id <> to_club_id)
)
SELECT s.club_id, s.transfer_season,
       count(*) FILTER (WHERE direction = 'in') AS transfers_in,
       count(*) FILTER (WHERE direction = 'out') AS transfers_out,
       sum(CASE WHEN direction = 'in' THEN coalesce(transfer_fee, 0) ELSE 0 END) AS spent,
       sum(CASE WHEN direction = 'out' THEN coalesce(transfer_fee, 0) ELSE 0 END) AS earned,
       earned - spent AS net
FROM s
JOIN clubs c ON c.club_id = s.club_id
GROUP BY s.club_id, s.transfer_season
