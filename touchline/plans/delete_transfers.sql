-- Outcome of every delete edit: deleted, already_deleted or not_found.
WITH k AS (
    SELECT d.seq, d.transfer_id, t.transfer_id IS NOT NULL AS known
    FROM transfer_edits d
    LEFT JOIN transfers t ON t.transfer_id = d.transfer_id
    WHERE d.action = 'delete'
), f AS (
    SELECT transfer_id, min(seq) AS first_seq FROM k WHERE known GROUP BY transfer_id
)
SELECT k.seq, k.transfer_id,
       CASE WHEN NOT k.known THEN 'not_found' WHEN k.seq = f.first_seq THEN 'deleted' ELSE 'already_deleted' END AS outcome
FROM k
LEFT JOIN f ON f.transfer_id = k.transfer_id
