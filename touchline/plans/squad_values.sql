-- Per stored club: player count, total and mean market value.
SELECT c.club_id, c.name, c.squad_size, c.average_age,
       count(p.player_id) AS player_count,
       coalesce(sum(p.market_value), 0) AS total_value,
       avg(p.market_value) AS avg_value
FROM clubs c
LEFT JOIN players p ON p.current_club_id = c.club_id
GROUP BY c.club_id, c.name, c.squad_size, c.average_age
