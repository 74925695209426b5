-- Games between two distinct non-zero clubs, tagged with the unordered pair.
SELECT game_id,
       least(home_club_id, away_club_id) AS club_a,
       greatest(home_club_id, away_club_id) AS club_b,
       home_club_id < away_club_id AS a_is_home
FROM games
WHERE home_club_id IS NOT NULL AND away_club_id IS NOT NULL
  AND home_club_id <> 0 AND away_club_id <> 0 AND home_club_id <> away_club_id
