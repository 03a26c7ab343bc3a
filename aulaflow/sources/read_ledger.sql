-- Complete ledger entries of both layouts, typed.
WITH parts AS (
  SELECT layout, string_split(line, '|') AS p FROM ledger_line
)
SELECT layout,
       trim(CASE layout WHEN 'changes' THEN p[1] ELSE p[3] END) AS idgrupo,
       trim(p[2]) AS username,
       CASE layout WHEN 'changes' THEN trim(p[3]) END AS tipo,
       CASE layout WHEN 'changes' THEN try_strptime(trim(p[4]), '%Y-%m-%d %H:%M:%S') END AS event_time,
       try_strptime(trim(CASE layout WHEN 'changes' THEN p[5] ELSE p[1] END), '%Y-%m-%d %H:%M:%S') AS processed_at,
       CASE layout WHEN 'withdrawals' THEN trim(p[4]) END AS action
FROM parts
WHERE (layout = 'changes' AND len(p) >= 5) OR (layout = 'withdrawals' AND len(p) >= 4)
