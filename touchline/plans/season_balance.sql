-- Per stored club and season text, totals over the club's fifty latest ledger rows.
WITH s AS (
    SELECT to_club_id AS club_id, 'in' AS direction, * FROM transfers WHERE to_club_id IS NOT NULL
    UNION ALL
    SELECT from_club_id, 'out', * FROM transfers
    WHERE from_club_id IS NOT NULL AND (to_club_id IS NULL OR from_club_id <> to_club_id)
), r AS (
    SELECT s.*, row_number() OVER (PARTITION BY s.club_id
                                   ORDER BY s.transfer_season DESC NULLS LAST, s.transfer_date DESC NULLS LAST, s.transfer_id) AS rn
    FROM s JOIN clubs c ON c.club_id = s.club_id
), g AS (
    SELECT club_id, transfer_season,
           count(*) FILTER (WHERE direction = 'in') AS transfers_in,
           count(*) FILTER (WHERE direction = 'out') AS transfers_out,
           sum(CASE WHEN direction = 'in' THEN coalesce(transfer_fee, 0) ELSE 0 END) AS spent,
           sum(CASE WHEN direction = 'out' THEN coalesce(transfer_fee, 0) ELSE 0 END) AS earned
    FROM r WHERE rn <= 50
    GROUP BY club_id, transfer_season
)
SELECT *, CAST(row_number() OVER (PARTITION BY club_id ORDER BY transfer_season DESC NULLS LAST) AS INTEGER) AS season_rank
FROM g
