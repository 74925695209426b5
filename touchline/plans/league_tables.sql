-- Final table of every domestic league and season: 3 points a win, 1 a draw.
WITH leagues AS (
    SELECT lower(strip_accents(competition_id)) AS k, min(competition_id) AS competition_id,
           arg_min(competition_type, competition_id) AS competition_type
    FROM competitions WHERE competition_id IS NOT NULL GROUP BY 1
), counted AS (
    SELECT l.competition_id, g.*
    FROM games g JOIN leagues l ON lower(strip_accents(g.competition_id)) = l.k
    WHERE l.competition_type = 'domestic_league' AND g.season IS NOT NULL
      AND g.home_club_goals IS NOT NULL AND g.away_club_goals IS NOT NULL AND g.home_club_id <> g.away_club_id
), sides AS (
    SELECT competition_id, season, home_club_id AS club_id, home_club_goals AS own, away_club_goals AS other FROM counted
    UNION ALL
    SELECT competition_id, season, away_club_id, away_club_goals, home_club_goals FROM counted
), totals AS (
    SELECT competition_id, season, club_id, count(*) AS played, count(*) FILTER (WHERE own > other) AS wins,
           count(*) FILTER (WHERE own = other) AS draws, count(*) FILTER (WHERE own < other) AS losses,
           CAST(sum(own) AS BIGINT) AS goals_for, CAST(sum(other) AS BIGINT) AS goals_against
    FROM sides GROUP BY ALL
)
SELECT competition_id, season, club_id,
       row_number() OVER (PARTITION BY competition_id, season
                          ORDER BY 3 * wins + draws DESC, goals_for - goals_against DESC, goals_for DESC, club_id) AS position,
       played, wins, draws, losses, goals_for, goals_against, 3 * wins + draws AS points
FROM totals
