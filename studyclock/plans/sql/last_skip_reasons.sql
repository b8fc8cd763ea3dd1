-- Each study's latest reason for skipping an automated read, null if that reason is not listed.
SELECT study_fk AS study_id, ai_skip_reasons.id AS reason_id, reason
FROM ai_study_logs AS logs
LEFT JOIN ai_skip_reasons ON ai_skip_reasons.id = reason_fk
WHERE reason_fk IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY study_fk ORDER BY created_at DESC, logs.id DESC) = 1
