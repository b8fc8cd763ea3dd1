SELECT
    id AS study_id, lag(id) OVER in_order AS previous_study_id, client_fk AS client_id, modalities,
    CAST(floor(epoch(created_at - lag(created_at) OVER in_order) / 60) AS BIGINT) AS gap_min,
    coalesce(nullif(order_id, '') = lag(order_id) OVER in_order, false) AS same_order
FROM $patient_studies
WHERE modalities IS NOT NULL
WINDOW in_order AS (PARTITION BY patient, modalities ORDER BY created_at, id)
QUALIFY created_at <= lag(created_at) OVER in_order + INTERVAL 720 HOUR
