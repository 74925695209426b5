-- Paid transfers against the player's current value.
SELECT t.transfer_id, t.player_id, t.player_name, t.transfer_date, t.transfer_fee, p.market_value,
       p.market_value - t.transfer_fee AS value_diff,
       CASE WHEN p.market_value - t.transfer_fee >= 0 THEN 'Value Deal' ELSE 'Overpaid' END AS verdict
FROM transfers t
JOIN players p ON p.player_id = t.player_id
WHERE t.transfer_fee > 0 AND p.market_value > 0
