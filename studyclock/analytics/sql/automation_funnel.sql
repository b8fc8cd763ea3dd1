SELECT
    month, organ, count(*) AS eligible,
    count(*) FILTER (study_id IN (SELECT study_fk FROM ai_study_logs)) AS attempted,
    count(*) FILTER (study_id IN (SELECT study_id FROM $last_skip_reasons)) AS skipped,
    count(*) FILTER (study_id IN (SELECT study_fk FROM reports WHERE rad_fk BETWEEN 101 AND 107))
        AS auto_drafted,
    count(*) FILTER (reader_id BETWEEN 101 AND 107) AS auto_final,
    auto_final / eligible AS auto_share
FROM $labelled_studies
LEFT JOIN $last_readers USING (study_id)
WHERE loosely_eligible
GROUP BY month, organ
