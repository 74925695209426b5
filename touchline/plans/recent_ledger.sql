-- Each stored club's fifty latest ledger rows by season text, then date, both descending.
WITH s AS (
    SELECT to_club_id AS club_id, 'in' AS direction, * FROM transfers WHERE to_club_id IS NOT NULL
    UNION ALL
    SELECT from_club_id, 'out', * FROM transfers
    WHERE from_club_id IS NOT NULL AND (to_club_id IS NULL OR from_club_id <> to_club_id)
), r AS (
    SELECT s.*, row_number() OVER (PARTITION BY s.club_id
                                   ORDER BY s.transfer_season DESC NULLS LAST, s.transfer_date DESC NULLS LAST, s.transfer_id) AS rn
    FROM s JOIN clubs c ON c.club_id = s.club_id
)
SELECT club_id, CAST(rn AS INTEGER) AS rank, transfer_id, direction, transfer_season, transfer_date, transfer_fee
FROM r
WHERE rn <= 50
