-- Course membership: every course-level role assignment with user and course.
SELECT ra.id AS assignment_id, ra.userid, u.username, u.firstname, u.lastname, u.email,
       u.deleted, ra.instanceid AS courseid, c.fullname, ra.roleid
FROM role_assignment ra
JOIN lms_user u ON u.id = ra.userid
JOIN lms_course c ON c.id = ra.instanceid
WHERE ra.contextlevel = 50
