WITH counted AS (
    SELECT month, reason_id, reason, count(*) AS studies
    FROM $timed_studies
    JOIN $last_skip_reasons USING (study_id)
    GROUP BY ALL
)
SELECT
    month, CAST(row_number() OVER ranking AS INTEGER) AS position, reason_id, reason, studies,
    studies / sum(studies) OVER (PARTITION BY month) AS share,
    sum(studies) OVER ranking / sum(studies) OVER (PARTITION BY month) AS cumulative_share
FROM counted
WINDOW ranking AS (PARTITION BY month ORDER BY studies DESC, reason_id NULLS LAST)
