-- Academic week of each participation row from week 1 on 2025-02-03.
SELECT id AS submission_id,
       CASE WHEN timecreated <= 0 THEN 'NO PRESENTADO'
            WHEN n BETWEEN 1 AND 16 THEN 'SEMANA ' || n
            WHEN n = 17 THEN 'SEMANA EXTRA'
            ELSE 'NO PRESENTADO' END AS week
FROM (SELECT id, timecreated,
             CAST(floor(((DATE '1970-01-01' + CAST(floor((timecreated - 18000) / 86400) AS INTEGER)) - DATE '2025-02-03') / 7) AS INTEGER) + 1 AS n
      FROM activity_submission)
