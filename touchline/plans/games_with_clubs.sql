-- Games whose two clubs are stored, with both names.
SELECT g.game_id, g.home_club_id, g.away_club_id, h.name AS home_club, a.name AS away_club,
       g.season, g.date, g.home_club_goals, g.away_club_goals, g.stadium, g.attendance, g.competition_id
FROM games g
JOIN clubs h ON h.club_id = g.home_club_id
JOIN clubs a ON a.club_id = g.away_club_id
