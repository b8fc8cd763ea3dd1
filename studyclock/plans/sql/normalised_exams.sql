-- Each ordered exam that has words, with ASCII letters in lower case.
SELECT
    study_id,
    translate(exam_words, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS exam
FROM $study_ordered_exams
WHERE exam_words <> ''
