-- The agreed turnaround in minutes, by modality code.
SELECT code, CAST(minutes AS BIGINT) AS minutes
FROM (VALUES ('XRAY', 60), ('CT', 180), ('MRI', 240), ('NM', 1440)) AS limits (code, minutes)
