-- Rows and pages of the three listings under default parameters.
SELECT 'players' AS listing, 50 AS per_page, count(*) AS total_rows, CAST(ceil(count(*) / 50.0) AS BIGINT) AS total_pages FROM players
UNION ALL
SELECT 'games', 10, count(*), CAST(ceil(count(*) / 10.0) AS BIGINT)
FROM games g JOIN clubs h ON h.club_id = g.home_club_id JOIN clubs a ON a.club_id = g.away_club_id
UNION ALL
SELECT 'transfers', 20, count(*), CAST(ceil(count(*) / 20.0) AS BIGINT) FROM transfers
