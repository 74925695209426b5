-- Head-to-head record of every unordered pair of distinct, non-zero clubs that met.
WITH g AS (
    SELECT least(home_club_id, away_club_id) AS club_a,
           greatest(home_club_id, away_club_id) AS club_b,
           CASE WHEN home_club_id < away_club_id THEN home_club_goals ELSE away_club_goals END AS a,
           CASE WHEN home_club_id < away_club_id THEN away_club_goals ELSE home_club_goals END AS b,
           attendance
    FROM games
    WHERE home_club_id IS NOT NULL AND away_club_id IS NOT NULL
      AND home_club_id <> 0 AND away_club_id <> 0 AND home_club_id <> away_club_id
)
SELECT club_a, club_b,
       count(*) AS matches,
       count(*) FILTER (WHERE a > b) AS a_wins,
       count(*) FILTER (WHERE b > a) AS b_wins,
       count(*) FILTER (WHERE a = b) AS draws,
       CAST(coalesce(sum(a), 0) AS BIGINT) AS a_goals,
       CAST(coalesce(sum(b), 0) AS BIGINT) AS b_goals,
       round(coalesce(avg(a + b), 0), 4) AS avg_goals,
       round(coalesce(avg(attendance), 0), 4) AS avg_attendance
FROM g
GROUP BY club_a, club_b
