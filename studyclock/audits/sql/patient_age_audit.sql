WITH ages AS (
    SELECT
        patient_age, count(*) AS studies,
        translate(replace(patient_age, ' ', ''), 'yearsmwd', 'YEARSMWD') AS text,
        [TRY_CAST(digits AS DOUBLE) FOR digits IN regexp_extract_all(text, '[0-9]+')] AS numbers,
        TRY_CAST(regexp_replace(patient_age, '[^0-9]', '', 'g') AS INTEGER) AS joined
    FROM studies
    GROUP BY patient_age
)
SELECT
    patient_age, studies,
    if(patient_age IS NOT NULL AND coalesce(joined, 0) < 15, 'Pediatric', 'Elder') AS patient_type,
    CASE
        WHEN regexp_full_match(text, '[0-9]{1,3}(Y|YRS|YEARS)?') THEN numbers[1]
        WHEN regexp_full_match(text, '[0-9]{1,3}M') THEN numbers[1] / 12
        WHEN regexp_full_match(text, '[0-9]{1,3}W') THEN numbers[1] / 52
        WHEN regexp_full_match(text, '[0-9]{1,3}D') THEN numbers[1] / 365
        WHEN regexp_full_match(text, '[0-9]{1,3}Y[0-9]{1,2}M') THEN numbers[1] + numbers[2] / 12
    END AS age_years,
    CASE
        WHEN age_years IS NULL THEN 'unreadable'
        WHEN (age_years < 15) = (patient_type = 'Pediatric') THEN 'agrees'
        ELSE 'mislabelled'
    END AS verdict
FROM ages
