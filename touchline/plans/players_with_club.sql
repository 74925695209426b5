-- Every player with the club's name, stored age and competition.
SELECT p.player_id, p.name, p.current_club_id, c.name AS club_name,
       c.average_age AS club_average_age, c.competition_id AS club_competition_id
FROM players p
LEFT JOIN clubs c ON c.club_id = p.current_club_id
