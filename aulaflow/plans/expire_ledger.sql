-- Stand-in ledger (every feed key, processed an hour later) kept at 2025-02-10 00:00.
SELECT * FROM (
  SELECT DISTINCT regexp_replace(idgrupo, '^\s+|\s+$', '', 'g') AS idgrupo, regexp_replace(numerodocumento, '^\s+|\s+$', '', 'g') AS username,
         valortipo AS tipo, fechacreacion AS event_time,
         fechacreacion + INTERVAL 1 HOUR AS processed_at
  FROM registrar_change)
WHERE processed_at >= TIMESTAMP '2025-02-03 00:00:00'
