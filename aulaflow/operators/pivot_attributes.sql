-- Profile fields 1..7 as columns; several values take the greatest text.
SELECT userid,
       MAX(CASE WHEN fieldid = 1 THEN data END) AS programa,
       MAX(CASE WHEN fieldid = 2 THEN data END) AS facultad,
       MAX(CASE WHEN fieldid = 3 THEN data END) AS edad,
       MAX(CASE WHEN fieldid = 4 THEN data END) AS genero,
       MAX(CASE WHEN fieldid = 5 THEN data END) AS celular,
       MAX(CASE WHEN fieldid = 6 THEN data END) AS jornada,
       MAX(CASE WHEN fieldid = 7 THEN data END) AS estrato
FROM user_info_data
WHERE fieldid BETWEEN 1 AND 7
GROUP BY userid
