-- Active since the 2023 season; inactive players split by whether they have a club id.
SELECT player_id,
       coalesce(last_season >= 2023, false) AS is_active,
       CASE WHEN coalesce(last_season >= 2023, false) THEN NULL
            WHEN current_club_id IS NOT NULL AND current_club_id <> 0 THEN 'inactive_or_abroad'
            ELSE 'inactive' END AS status
FROM players
