SELECT * FROM $all_case_details SEMI JOIN $group_studies USING (study_id)
