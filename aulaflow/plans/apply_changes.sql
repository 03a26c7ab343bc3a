-- Final role per (user, course) after the live whole-term run; last change wins.
WITH rows AS (
  SELECT seq, regexp_replace(idgrupo, '^\s+|\s+$', '', 'g') AS idgrupo, regexp_replace(numerodocumento, '^\s+|\s+$', '', 'g') AS username,
         valortipo AS tipo, fechacreacion AS event_time, nombres, apellidos,
         row_number() OVER (PARTITION BY regexp_replace(idgrupo, '^\s+|\s+$', '', 'g'), regexp_replace(numerodocumento, '^\s+|\s+$', '', 'g'), valortipo,
                                         fechacreacion ORDER BY fechacreacion, seq) > 1 AS rep
  FROM registrar_change
  WHERE fechacreacion >= TIMESTAMP '2025-01-20 00:00:00' AND fechacreacion <= TIMESTAMP '2025-06-08 23:59:59'
),
courses AS (
  SELECT regexp_replace(summary, '^\s+|\s+$', '', 'g') AS idgrupo, MIN(id) AS courseid, MIN(fullname) AS fullname
  FROM lms_course GROUP BY regexp_replace(summary, '^\s+|\s+$', '', 'g') HAVING COUNT(*) = 1
),
users AS (SELECT username, MIN(id) AS userid, arg_min_null(email, id) AS email
          FROM lms_user GROUP BY username),
x AS (
  SELECT r.*, c.courseid, c.fullname, u.userid, u.email,
         CASE WHEN r.tipo = 'CAMBIO DE GRUPO' THEN 'Reportado'
              WHEN c.courseid IS NULL THEN 'Error: curso no encontrado'
              WHEN u.userid IS NULL THEN 'Error: usuario no encontrado'
              ELSE 'Procesado OK' END AS lookup
  FROM rows r
  LEFT JOIN courses c ON c.idgrupo = r.idgrupo
  LEFT JOIN users u ON u.username = r.username
),
o AS (
  SELECT seq, tipo, username,
         COALESCE(nombres, '') || ' ' || COALESCE(apellidos, '') AS nombre,
         email, idgrupo, fullname AS curso, event_time AS fecha_oracle,
         CASE WHEN tipo NOT IN ('ADICIÓN', 'CANCELACIÓN', 'CAMBIO DE GRUPO') THEN 'Tipo no reconocido'
              WHEN rep AND lookup IN ('Reportado', 'Procesado OK') THEN 'Ya procesado'
              ELSE lookup END AS estado,
         userid, courseid
  FROM x
),
last AS (
  SELECT userid, courseid, arg_max_null(tipo, (fecha_oracle, seq)) AS tipo,
         arg_max_null(seq, (fecha_oracle, seq)) AS last_seq,
         arg_max_null(fecha_oracle, (fecha_oracle, seq)) AS last_time
  FROM o
  WHERE estado = 'Procesado OK' AND tipo IN ('ADICIÓN', 'CANCELACIÓN')
  GROUP BY userid, courseid
),
had AS (SELECT DISTINCT userid, instanceid AS courseid FROM role_assignment WHERE contextlevel = 50),
final AS (
  SELECT l.userid, l.courseid,
         CAST(CASE WHEN l.tipo = 'ADICIÓN' THEN 5 ELSE 9 END AS BIGINT) AS final_roleid,
         l.last_seq, l.last_time, h.userid IS NOT NULL AS had_role
  FROM last l LEFT JOIN had h ON h.userid = l.userid AND h.courseid = l.courseid
)
SELECT * FROM final
