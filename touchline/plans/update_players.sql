-- New values of every stored player with a valid update: the highest seq wins, NULLs included.
WITH e AS (
    SELECT seq, player_id, nullif(last_season, 0) AS last_season, nullif(position, '') AS position,
           nullif(sub_position, '') AS sub_position, nullif(foot, '') AS foot,
           nullif(market_value, 0) AS market_value, nullif(image_url, '') AS image_url
    FROM player_edits
    WHERE action = 'update'
), v AS (
    SELECT e.* FROM e JOIN players p ON p.player_id = e.player_id
    WHERE NOT (coalesce(length(e.position) > 50, false) OR coalesce(length(e.sub_position) > 50, false)
               OR coalesce(length(e.foot) > 10, false) OR coalesce(length(e.image_url) > 500, false))
)
SELECT player_id, last_season, position, sub_position, foot, market_value, image_url, seq
FROM v
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY seq DESC) = 1
