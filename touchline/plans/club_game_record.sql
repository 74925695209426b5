-- Per club id: games, wins, draws, losses and goals over home and away games.
WITH s AS (
    SELECT home_club_id AS club_id, home_club_goals AS own, away_club_goals AS opp FROM games WHERE home_club_id IS NOT NULL
    UNION ALL
    SELECT away_club_id, away_club_goals, home_club_goals FROM games WHERE away_club_id IS NOT NULL
)
SELECT club_id,
       count(*) AS played,
       count(*) FILTER (WHERE own > opp) AS wins,
       count(*) FILTER (WHERE own = opp) AS draws,
       count(*) FILTER (WHERE own < opp) AS losses,
       CAST(coalesce(sum(own), 0) AS BIGINT) AS goals_for,
       CAST(coalesce(sum(opp), 0) AS BIGINT) AS goals_against
FROM s
GROUP BY club_id
