-- Outcome of every insert in the player change log, with the new ids of accepted rows.
WITH e AS (
    SELECT seq, nullif(name, '') AS name, nullif(current_club_id, 0) AS current_club_id,
           nullif(country_of_citizenship, '') AS country_of_citizenship, nullif(position, '') AS position,
           nullif(sub_position, '') AS sub_position, nullif(foot, '') AS foot, nullif(image_url, '') AS image_url
    FROM player_edits
    WHERE action = 'insert'
), r AS (
    SELECT e.seq,
           CASE WHEN e.name IS NULL THEN 'missing_name'
                WHEN e.current_club_id IS NOT NULL AND c.club_id IS NULL THEN 'unknown_club'
                WHEN length(e.name) > 100 OR length(e.country_of_citizenship) > 50 OR length(e.position) > 50
                     OR length(e.sub_position) > 50 OR length(e.foot) > 10 OR length(e.image_url) > 500 THEN 'too_long'
           END AS reason
    FROM e
    LEFT JOIN clubs c ON c.club_id = e.current_club_id
)
SELECT seq, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome, reason,
       CASE WHEN reason IS NULL
            THEN (SELECT max(player_id) FROM players) + row_number() OVER (PARTITION BY reason IS NULL ORDER BY seq)
       END AS player_id
FROM r
