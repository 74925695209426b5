-- Every transfer with its player's profile fields.
SELECT t.transfer_id, t.player_id, t.player_name, p.country_of_citizenship, p.date_of_birth,
       CAST(year(p.date_of_birth) AS INTEGER) AS birth_year, p.position, p.image_url
FROM transfers t
LEFT JOIN players p ON p.player_id = t.player_id
