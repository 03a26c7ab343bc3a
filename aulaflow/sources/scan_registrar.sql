-- Roster rows of term 2025-1, level PREGRADO (any case).
SELECT numerodocumento, nombres, apellidos, email, idgrupo, periodoacademico, fechanacimiento
FROM registrar_roster
WHERE periodoacademico LIKE '2025-1%' AND lower(periodoacademico) LIKE '%pregrado%'
