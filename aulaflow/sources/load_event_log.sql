-- The event log: valid rows once per id, with Bogota local time and day.
SELECT DISTINCT id, userid, courseid, contextid, contextlevel, contextinstanceid, component,
       action, target, objectid, timecreated,
       TIMESTAMP '1970-01-01 00:00:00' + to_seconds(timecreated - 18000) AS local_time,
       (DATE '1970-01-01' + CAST(floor((timecreated - 18000) / 86400) AS INTEGER)) AS local_day
FROM event_log
WHERE id IS NOT NULL AND userid IS NOT NULL AND courseid IS NOT NULL
  AND contextlevel IS NOT NULL AND action IS NOT NULL AND target IS NOT NULL
  AND timecreated IS NOT NULL
