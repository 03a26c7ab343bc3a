-- Repeats of a key within the feed (empty ledger): all but the first are processed.
SELECT seq, regexp_replace(idgrupo, '^\s+|\s+$', '', 'g') AS idgrupo, regexp_replace(numerodocumento, '^\s+|\s+$', '', 'g') AS numerodocumento,
       valortipo, fechacreacion,
       row_number() OVER (PARTITION BY regexp_replace(idgrupo, '^\s+|\s+$', '', 'g'), regexp_replace(numerodocumento, '^\s+|\s+$', '', 'g'), valortipo,
                                       fechacreacion ORDER BY fechacreacion, seq) > 1 AS processed
FROM registrar_change
