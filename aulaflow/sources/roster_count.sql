-- Eligible roster rows of term 2025-1, level PREGRADO, and distinct pairs.
SELECT COUNT(*) AS eligible,
       COUNT(DISTINCT (regexp_replace(numerodocumento, '^\s+|\s+$', '', 'g'), regexp_replace(idgrupo, '^\s+|\s+$', '', 'g'))) AS distinct_pairs
FROM registrar_roster
WHERE periodoacademico LIKE '2025-1%' AND lower(periodoacademico) LIKE '%pregrado%'
