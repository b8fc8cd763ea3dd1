-- Each study's latest report that has a reader.
SELECT study_fk AS study_id, rad_fk AS reader_id
FROM reports
WHERE rad_fk IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY study_fk ORDER BY created_at DESC, id DESC) = 1
