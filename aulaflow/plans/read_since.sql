-- The change feed from 2025-01-20 00:00 to 2025-06-08 23:59:59, repeats kept.
SELECT seq, idgrupo, numerodocumento, valortipo, fechacreacion
FROM registrar_change
WHERE fechacreacion >= TIMESTAMP '2025-01-20 00:00:00' AND fechacreacion <= TIMESTAMP '2025-06-08 23:59:59'
