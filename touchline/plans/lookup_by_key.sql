-- Stored player rows for the ids named in the player change log.
SELECT * FROM players WHERE player_id IN (SELECT player_id FROM player_edits WHERE player_id IS NOT NULL)
