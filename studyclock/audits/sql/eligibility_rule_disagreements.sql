SELECT
    study_name, if(study_count >= 2, 'several_exams', 'longer_name') AS cause,
    count(*) AS studies, count(DISTINCT client_id) AS sites, min(study_id) AS first_study_id
FROM $labelled_studies
WHERE loosely_eligible AND report_type <> 'BIONIC'
GROUP BY ALL
