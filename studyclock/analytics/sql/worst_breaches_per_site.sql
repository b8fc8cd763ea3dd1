SELECT
    client_id, month, CAST(row_number() OVER worst_first AS INTEGER) AS position, study_id,
    modalities, tat_min, limit_min, tat_min - limit_min AS minutes_over
FROM $timed_studies
WHERE client_id IS NOT NULL AND tat_min > limit_min
WINDOW worst_first AS (PARTITION BY client_id, month ORDER BY tat_min - limit_min DESC, study_id)
QUALIFY position <= 10
