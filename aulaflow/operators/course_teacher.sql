-- One teacher username per course (lowest assignment id), else '0'.
SELECT c.id AS courseid,
       COALESCE((SELECT arg_min_null(u.username, ra.id)
                 FROM role_assignment ra JOIN lms_user u ON u.id = ra.userid
                 WHERE ra.roleid = 3 AND ra.contextlevel = 50 AND ra.instanceid = c.id),
                '0') AS teacher
FROM lms_course c
