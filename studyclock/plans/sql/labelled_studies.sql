-- Each study with the labels read from its rules, and both rules of eligibility.
WITH searched AS (
    SELECT
        *,
        regexp_extract(
            text,
            '"list":\s*(\[(?:"[^"]*"|[^"\[\]]|\[(?:"[^"]*"|[^"\[\]])*\])*\]'
            || '|\{(?:"[^"]*"|[^"{}])*\}|"[^"]*"|[^"\[\]{},]+[,}])?',
            1
        ) AS list_text,
        TRY_CAST(regexp_extract(text, '"mod_study":(?:"?([+-]?[0-9]+))?', 1) AS BIGINT) AS code
    FROM $study_orders
),
named AS (
    SELECT
        *,
        trim(regexp_replace(list_text, '[[:punct:][:cntrl:] ]+', ' ', 'g'), ' ') AS study_name,
        CAST(coalesce(json_array_length(doc, '$.list'), 0) AS INTEGER) AS study_count,
        ['CT Brain', 'CT PNS'] || [
            'XRAY Radiograph ' || part
            FOR part IN ['Chest', 'Knee', 'Ankle', 'Elbow', 'Shoulder', 'Heel', 'Foot', 'Leg']
        ] AS exams,
        contains(study_name, 'Spine') OR study_name ILIKE '%xray radiograph spine%' AS of_spine
    FROM searched
)
SELECT
    id AS study_id, client_fk AS client_id, created_at, CAST(created_at AS DATE) AS date, month,
    order_id, patient_id, patient_age, modalities, study_name, study_count,
    if(modalities = 'XRAY' AND code = 43, 'XRAY Special', modalities) AS modality,
    if(study_count < 2 AND (list_contains(exams, study_name) OR of_spine), 'BIONIC', 'NON-BIONIC')
        AS report_type,
    of_spine OR len([exam FOR exam IN exams IF contains(study_name, exam)]) > 0 AS loosely_eligible,
    string_split(study_name, ' ')[-1] AS organ,
    'https://cases.example/' || id AS study_link
FROM named
