-- Mean market value of each club's active players with a known value.
SELECT current_club_id AS club_id, avg(market_value) AS club_average_value, count(*) AS players
FROM players
WHERE last_season >= 2023 AND market_value IS NOT NULL AND current_club_id IS NOT NULL AND current_club_id <> 0
GROUP BY current_club_id
