-- Every change against every ledger entry that belongs to it.
WITH c AS (
    SELECT DISTINCT regexp_replace(idgrupo, '^\s+|\s+$', '', 'g') AS idgrupo,
        regexp_replace(numerodocumento, '^\s+|\s+$', '', 'g') AS username, valortipo AS tipo,
        fechacreacion AS event_time
    FROM registrar_change WHERE valortipo IN ('ADICIÓN', 'CANCELACIÓN', 'CAMBIO DE GRUPO')
), parts AS (
    SELECT layout, list_transform(string_split(line, '|'), lambda x: trim(x)) AS p FROM ledger_line
), e AS (
    SELECT p[1] AS g, p[2] AS u, p[3] AS t, try_strptime(p[4], '%Y-%m-%d %H:%M:%S') AS happened,
        try_strptime(p[5], '%Y-%m-%d %H:%M:%S') AS done, NULL AS action
    FROM parts WHERE layout = 'changes' AND len(p) >= 5
    UNION ALL
    SELECT p[3], p[2], 'CANCELACIÓN', NULL, try_strptime(p[1], '%Y-%m-%d %H:%M:%S'), p[4]
    FROM parts WHERE layout = 'withdrawals' AND len(p) >= 4
)
SELECT idgrupo, username, tipo, event_time, count(e.g) AS entradas,
    CASE WHEN count(e.g) FILTER (WHERE action IS NULL OR action = 'ROL_CAMBIADO') > 0 THEN 'procesado'
        WHEN count(e.g) > 0 THEN 'sin efecto' ELSE 'pendiente' END AS estado,
    min(done) FILTER (WHERE action IS NULL OR action = 'ROL_CAMBIADO') AS procesado_en
FROM c LEFT JOIN e ON g = idgrupo AND u = username AND t = tipo
    AND CASE WHEN action IS NULL THEN happened = event_time ELSE CAST(done AS DATE) = CAST(event_time AS DATE) END
GROUP BY ALL
