-- Each response that has findings, with its classification if that is a string other than ''.
SELECT
    id, report_fk, created_at,
    CASE WHEN json_type(value) = 'VARCHAR' THEN nullif(value ->> '$', '') END AS label
FROM (
    SELECT *, TRY_CAST(findings AS JSON) -> '$.findings.case_type.classification' AS value
    FROM ai_model_responses
    WHERE findings IS NOT NULL
)
