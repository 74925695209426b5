-- The fifty latest paid deals.
WITH d AS (
    SELECT t.transfer_id, t.player_name, t.transfer_date, t.transfer_fee, p.market_value,
           p.market_value - t.transfer_fee AS value_diff,
           CASE WHEN p.market_value - t.transfer_fee >= 0 THEN 'Value Deal' ELSE 'Overpaid' END AS verdict
    FROM transfers t
    JOIN players p ON p.player_id = t.player_id
    WHERE t.transfer_fee > 0 AND p.market_value > 0
)
SELECT CAST(row_number() OVER (ORDER BY transfer_date DESC NULLS LAST, transfer_id) AS INTEGER) AS rank,
       transfer_id, player_name, transfer_date, transfer_fee, market_value, value_diff, verdict
FROM d
QUALIFY rank <= 50
