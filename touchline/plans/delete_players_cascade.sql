-- Stored players named by delete changes, and every transfer carrying their ids.
WITH d AS (
    SELECT DISTINCT p.player_id FROM player_edits e JOIN players p ON p.player_id = e.player_id WHERE e.action = 'delete'
)
SELECT 'players' AS table_name, player_id AS row_id FROM d
UNION ALL
SELECT 'transfers', t.transfer_id FROM transfers t JOIN d ON d.player_id = t.player_id
