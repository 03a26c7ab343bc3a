-- Live withdrawals of every term day, each assignment on the first day that matches it.
WITH c AS (
  SELECT DISTINCT CAST(fechacreacion AS DATE) AS day, regexp_replace(numerodocumento, '^\s+|\s+$', '', 'g') AS documento,
         regexp_replace(idgrupo, '^\s+|\s+$', '', 'g') AS idgrupo
  FROM registrar_change
  WHERE valortipo = 'CANCELACIÓN'
    AND fechacreacion >= TIMESTAMP '2025-01-20 00:00:00'
    AND fechacreacion < TIMESTAMP '2025-06-09 00:00:00'
),
mt AS (
  SELECT c.day, c.documento, c.idgrupo, u.id AS usuario_id,
         COALESCE(u.firstname, '') || ' ' || COALESCE(u.lastname, '') AS nombre_completo,
         co.id AS curso_id, co.fullname AS curso_nombre, ra.roleid, ra.id AS id_asignacion_rol
  FROM c
  JOIN lms_user u ON u.username = c.documento
  JOIN lms_course co ON co.idnumber = c.idgrupo
  JOIN role_assignment ra ON ra.userid = u.id AND ra.instanceid = co.id
  WHERE ra.contextlevel = 50 AND ra.roleid IN (5, 16, 17)
),
firstday AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id_asignacion_rol
                                 ORDER BY day, documento, idgrupo) AS k FROM mt) WHERE k = 1
)
SELECT documento, idgrupo, usuario_id, nombre_completo, curso_id, curso_nombre,
       CAST(roleid AS VARCHAR) AS rol_actual, id_asignacion_rol, 'Éxito' AS resultado
FROM firstday
