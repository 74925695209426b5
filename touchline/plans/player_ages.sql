-- Completed years of age on 2025-06-30 and year of birth.
SELECT player_id,
       CAST(2025 - year(date_of_birth)
            - CASE WHEN month(date_of_birth) > 6 OR (month(date_of_birth) = 6 AND day(date_of_birth) > 30) THEN 1 ELSE 0 END
            AS INTEGER) AS age,
       CAST(year(date_of_birth) AS INTEGER) AS birth_year
FROM players
