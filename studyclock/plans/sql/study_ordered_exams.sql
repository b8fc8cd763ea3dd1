WITH elements AS (
    SELECT
        id AS study_id,
        generate_subscripts(json_extract(doc, '$.list[*]'), 1) AS position,
        unnest(json_extract(doc, '$.list[*]')) AS element,
        CASE
            WHEN json_type(doc, '$.mod_study') IN ('BIGINT', 'UBIGINT')
                OR json_type(doc, '$.mod_study') = 'VARCHAR'
                AND regexp_full_match(doc ->> '$.mod_study', '[0-9]+')
            THEN TRY_CAST(doc ->> '$.mod_study' AS BIGINT)
        END AS catalogue_id
    FROM $study_orders
)
SELECT
    study_id, CAST(position AS INTEGER) AS position, element ->> '$' AS exam,
    trim(regexp_replace(exam, '[[:punct:][:cntrl:] ]+', ' ', 'g'), ' ') AS exam_words,
    catalogue_id, name AS catalogue_name
FROM elements
LEFT JOIN mod_studies ON mod_studies.id = catalogue_id
WHERE json_type(element) = 'VARCHAR'
