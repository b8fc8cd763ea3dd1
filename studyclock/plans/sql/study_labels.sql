SELECT study_id, study_name, study_count, modality, report_type FROM $labelled_studies
