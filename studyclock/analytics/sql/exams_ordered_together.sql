WITH exams AS (
    SELECT *, count(*) OVER (PARTITION BY exam) AS n FROM (SELECT DISTINCT * FROM $normalised_exams)
)
SELECT
    a.exam AS exam_a, b.exam AS exam_b, count(*) AS studies_both,
    a.n AS studies_a, b.n AS studies_b,
    count(*) * (SELECT count(DISTINCT study_id) FROM exams) / (a.n * b.n) AS lift
FROM exams AS a
JOIN exams AS b ON a.study_id = b.study_id AND a.exam < b.exam
GROUP BY a.exam, b.exam, a.n, b.n
HAVING count(*) >= 2
