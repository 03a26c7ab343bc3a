-- Every unknown document against every live account by edit distance with swaps.
WITH n AS (
    SELECT numerodocumento AS d, nombres || ' ' || apellidos AS name FROM registrar_roster
    UNION ALL SELECT numerodocumento, nombres || ' ' || apellidos FROM registrar_change
), u AS (
    SELECT regexp_replace(d, '^\s+|\s+$', '', 'g') AS documento,
        trim(regexp_replace(lower(strip_accents(name)), '\s+', ' ', 'g')) AS name FROM n
), unknown AS (
    SELECT documento, list(DISTINCT name) AS names FROM u
    WHERE documento NOT IN (SELECT username FROM lms_user) GROUP BY documento
), f AS (
    SELECT documento, a.id AS userid, username,
        CASE length(documento) - length(username) WHEN 1 THEN 'sobra' WHEN -1 THEN 'falta'
            ELSE CASE WHEN levenshtein(documento, username) = 1 THEN 'cambio' ELSE 'intercambio' END
        END AS desliz,
        coalesce(list_contains(names, nullif(trim(regexp_replace(lower(strip_accents(
            firstname || ' ' || lastname)), '\s+', ' ', 'g')), '')), false) AS mismo_nombre
    FROM unknown CROSS JOIN lms_user a
    WHERE deleted = 0 AND damerau_levenshtein(documento, username) = 1
)
SELECT *, count(*) OVER (PARTITION BY documento) AS candidatos FROM f
