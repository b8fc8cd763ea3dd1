-- Each automated read is set against the mean of the human reads of its exam, site and shift.
WITH reads AS (
    SELECT
        study_name, reader_id BETWEEN 101 AND 107 AS automated,
        ln(1 + CAST(tat_min AS DOUBLE)) AS own,
        avg(own) FILTER (NOT automated) OVER stratum AS human
    FROM $labelled_studies AS labelled
    JOIN $timed_studies USING (study_id)
    JOIN $last_readers USING (study_id)
    WHERE report_type = 'BIONIC' AND tat_min >= 0
    WINDOW stratum AS (
        PARTITION BY study_name, labelled.client_id, hour(created_at) BETWEEN 8 AND 19
    )
    QUALIFY human IS NOT NULL AND bool_or(automated) OVER stratum
)
SELECT
    study_name, count(*) FILTER (automated) AS automated_studies,
    count(*) FILTER (NOT automated) AS human_studies,
    exp(avg(own) FILTER (automated)) - 1 AS automated_min,
    exp(avg(human) FILTER (automated)) - 1 AS human_min,
    human_min - automated_min AS saved_min
FROM reads
GROUP BY study_name
