-- Every stored club's transfers in and out, with current club names and player fields.
WITH s AS (
    SELECT to_club_id AS club_id, 'in' AS direction, * FROM transfers WHERE to_club_id IS NOT NULL
    UNION ALL
    SELECT from_club_id, 'out', * FROM transfers
    WHERE from_club_id IS NOT NULL AND (to_club_id IS NULL OR from_club_id <> to_club_id)
)
SELECT s.club_id, s.transfer_id, s.direction, s.transfer_date, s.transfer_season, s.player_name,
       s.from_club_id, s.to_club_id, f.name AS from_club_name, t.name AS to_club_name, s.transfer_fee,
       s.market_value_in_eur AS transfer_market_value, p.market_value AS current_market_value,
       p.position, p.country_of_citizenship
FROM s
JOIN clubs c ON c.club_id = s.club_id
LEFT JOIN clubs f ON f.club_id = s.from_club_id
LEFT JOIN clubs t ON t.club_id = s.to_club_id
LEFT JOIN players p ON p.player_id = s.player_id
