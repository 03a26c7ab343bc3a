-- Live roster enrolment of term 2025-1, level PREGRADO.
WITH pairs AS (
  SELECT username, idgrupo,
         arg_min_null(nombres, (nombres, apellidos, email IS NULL, COALESCE(email, ''))) AS nombres,
         arg_min_null(apellidos, (nombres, apellidos, email IS NULL, COALESCE(email, ''))) AS apellidos,
         arg_min_null(email, (nombres, apellidos, email IS NULL, COALESCE(email, ''))) AS email
  FROM (SELECT regexp_replace(numerodocumento, '^\s+|\s+$', '', 'g') AS username, regexp_replace(idgrupo, '^\s+|\s+$', '', 'g') AS idgrupo,
               nombres, apellidos, email
        FROM registrar_roster WHERE periodoacademico LIKE '2025-1%' AND lower(periodoacademico) LIKE '%pregrado%')
  GROUP BY username, idgrupo
),
users AS (SELECT username, MIN(id) AS userid FROM lms_user WHERE deleted = 0 GROUP BY username),
courses AS (
  SELECT regexp_replace(summary, '^\s+|\s+$', '', 'g') AS idgrupo, MIN(id) AS courseid, MIN(fullname) AS fullname
  FROM lms_course GROUP BY regexp_replace(summary, '^\s+|\s+$', '', 'g') HAVING COUNT(*) = 1
),
enrolled AS (SELECT DISTINCT userid, instanceid AS courseid FROM role_assignment WHERE contextlevel = 50),
x AS (
  SELECT p.*, u.userid, c.courseid, c.fullname,
         CASE WHEN u.userid IS NULL THEN 'Usuario no existe en Moodle'
              WHEN c.courseid IS NULL THEN 'Curso no encontrado (IDGRUPO no coincide)'
              WHEN e.userid IS NOT NULL THEN 'El usuario ya estaba matriculado'
              ELSE 'Matriculado exitosamente' END AS resultado
  FROM pairs p
  LEFT JOIN users u ON u.username = p.username
  LEFT JOIN courses c ON c.idgrupo = p.idgrupo
  LEFT JOIN enrolled e ON e.userid = u.userid AND e.courseid = c.courseid
)
SELECT username, array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(regexp_replace(nombres, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda t: upper(t[1]) || t[2:]), '') AS nombres, array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(regexp_replace(apellidos, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda t: upper(t[1]) || t[2:]), '') AS apellidos, email,
       CASE WHEN resultado = 'Matriculado exitosamente' THEN courseid END AS courseid,
       CASE WHEN resultado = 'Matriculado exitosamente' THEN fullname END AS coursename,
       idgrupo, resultado
FROM x
