-- Live accounts with the name of a document that no account carries.
WITH n AS (
  SELECT numerodocumento AS d, nombres || ' ' || apellidos AS name FROM registrar_roster
  UNION ALL SELECT numerodocumento, nombres || ' ' || apellidos FROM registrar_change
),
u AS (
  SELECT DISTINCT regexp_replace(d, '^\s+|\s+$', '', 'g') AS documento,
         trim(regexp_replace(lower(strip_accents(name)), '\s+', ' ', 'g')) AS name FROM n
),
a AS (
  SELECT id AS userid, username, email, trim(regexp_replace(lower(strip_accents(
         firstname || ' ' || lastname)), '\s+', ' ', 'g')) AS name FROM lms_user WHERE deleted = 0
),
f AS (
  SELECT DISTINCT documento, userid, username, email FROM u JOIN a USING (name)
  WHERE name <> '' AND documento NOT IN (SELECT username FROM lms_user)
)
SELECT *, count(*) OVER (PARTITION BY documento) AS candidatos FROM f
