SELECT
    month, client_id, count(*) AS special_studies, count(tat_min) AS timed_studies,
    count(*) FILTER (tat_min > 60) AS flagged_at_60,
    count(*) FILTER (tat_min > 180) AS flagged_at_180,
    count(*) FILTER (tat_min BETWEEN 61 AND 180) AS cleared
FROM $timed_studies
SEMI JOIN (FROM $labelled_studies WHERE modality <> modalities) USING (study_id)
GROUP BY month, client_id
