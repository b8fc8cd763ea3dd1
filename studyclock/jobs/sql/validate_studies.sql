WITH checked AS (
    SELECT
        orders.id AS study_id,
        concat_ws(
            ',',
            CASE WHEN client_sites.id IS NULL THEN 'unknown_site' END,
            CASE WHEN trim(coalesce(order_id, ''), ' ') = '' THEN 'no_order' END,
            if(modalities IN ('XRAY', 'CT', 'MRI', 'NM', 'US', 'MG'), NULL, 'bad_modality'),
            CASE
                WHEN doc IS NULL THEN 'bad_rules'
                WHEN coalesce(json_array_length(doc, '$.list'), 0) = 0 THEN 'no_exams'
            END,
            if(regexp_matches(patient_age, '[0-9]'), NULL, 'bad_age')
        ) AS problems
    FROM $study_orders AS orders
    LEFT JOIN client_sites ON client_sites.id = client_fk
)
SELECT study_id, if(problems = '', 'accepted', 'quarantine') AS destination, problems FROM checked
