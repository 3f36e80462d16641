-- Every requested enrollment, with the student's unpaid fines.
WITH u AS (SELECT student_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM fines WHERE trim(paid_date) = '') GROUP BY 1)
SELECT e.student_id, e.course_id, e.register_date, COALESCE(u.n, 0) AS unpaid_fines, COALESCE(u.n, 0) > 0 AS rejected
FROM (SELECT DISTINCT * FROM enrollments) e LEFT JOIN u ON u.student_id = e.student_id
