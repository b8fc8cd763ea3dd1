SELECT
    client_id, modality, client_name,
    count(*) AS studies,
    count(*) FILTER (rejected_reports > 0) AS rejected_studies,
    count(*) FILTER (eqc_rejects) AS eqc_rejected_studies,
    CAST(sum(rejected_reports) AS BIGINT) AS rejections,
    rejected_studies / count(*) AS rejected_share,
    max(rejection_time) AS last_rejection_at
FROM $group_studies
JOIN $labelled_studies USING (study_id)
JOIN $study_rejections USING (study_id)
GROUP BY client_id, modality, client_name
