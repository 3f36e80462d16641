-- Students with unpaid fines and the courses that these block.
WITH u AS (SELECT DISTINCT * FROM fines WHERE trim(paid_date) = '')
SELECT student_id, COUNT(*) AS unpaid_fines, SUM(amount) AS amount_owed, MIN(issue_date) AS oldest_issue,
       (SELECT COUNT(DISTINCT course_id) FROM enrollments e WHERE e.student_id = u.student_id) AS held_enrollments
FROM u GROUP BY student_id
