-- Each study with its rules as text without backslashes, and as a document if they are an object.
SELECT
    *,
    CAST(date_trunc('month', created_at) AS DATE) AS month,
    CASE WHEN json_type(TRY_CAST(text AS JSON)) = 'OBJECT' THEN TRY_CAST(text AS JSON) END AS doc
FROM (SELECT *, replace(coalesce(rules, ''), chr(92), '') AS text FROM studies)
