-- The transfer listing: newest first, ranked and paged by twenty.
SELECT t.transfer_id, t.transfer_date, t.transfer_season, t.player_id, t.player_name, t.from_club_name,
       t.to_club_name, t.transfer_fee, t.market_value_in_eur, p.country_of_citizenship, p.date_of_birth,
       p.position, p.image_url, CAST(year(p.date_of_birth) AS INTEGER) AS birth_year,
       row_number() OVER (ORDER BY t.transfer_date DESC NULLS LAST, t.transfer_id) AS rank,
       CAST(ceil(row_number() OVER (ORDER BY t.transfer_date DESC NULLS LAST, t.transfer_id) / 20.0) AS BIGINT) AS page
FROM transfers t
LEFT JOIN players p ON p.player_id = t.player_id
