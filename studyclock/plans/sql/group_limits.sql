-- Each study once for each hospital group that lists its site, with that group's limit.
SELECT DISTINCT
    hospital_groups.id AS group_id, studies.id AS study_id,
    CAST(date_trunc('month', created_at) AS DATE) AS month,
    least(
        if(contains(modalities, 'XRAY'), coalesce(xray_limit_min, 60), NULL),
        if(contains(modalities, 'CT'), coalesce(ct_limit_min, 180), NULL),
        if(contains(modalities, 'MRI'), coalesce(mri_limit_min, 240), NULL),
        if(contains(modalities, 'NM'), coalesce(nm_limit_min, 1440), NULL)
    ) AS limit_min
FROM studies
JOIN client_sites ON client_sites.id = studies.client_fk
JOIN group_sites ON group_sites.client_fk = studies.client_fk
JOIN hospital_groups ON hospital_groups.id = group_fk
