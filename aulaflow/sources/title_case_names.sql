-- Registrar names in title case: a letter after a non-letter, non-digit is upper case.
SELECT nombres AS nombres_raw, apellidos AS apellidos_raw,
       array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(regexp_replace(nombres, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda t: upper(t[1]) || t[2:]), '') AS nombres, array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(regexp_replace(apellidos, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda t: upper(t[1]) || t[2:]), '') AS apellidos
FROM (SELECT DISTINCT nombres, apellidos FROM registrar_roster)
