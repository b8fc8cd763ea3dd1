"""Data quality audits for source data and labelling issues that make the reports misleading."""

from studyclock.audits.consistency import (
    activation_time_disagreements,
    changes_after_month_close,
    reader_attribution_mismatches,
    status_order_violations,
    tat_reconciliation,
)
from studyclock.audits.delivery import (
    key_violations,
    late_arrival_profile,
    source_freshness,
)
from studyclock.audits.extracts import (
    duplicate_tat_rows,
    orphan_references,
    source_profile,
)
from studyclock.audits.labelling import (
    eligibility_rule_disagreements,
    exam_catalogue_match,
    patient_age_audit,
    special_xray_limit_impact,
)

__all__ = [
    "activation_time_disagreements",
    "changes_after_month_close",
    "duplicate_tat_rows",
    "eligibility_rule_disagreements",
    "exam_catalogue_match",
    "key_violations",
    "late_arrival_profile",
    "orphan_references",
    "patient_age_audit",
    "reader_attribution_mismatches",
    "source_freshness",
    "source_profile",
    "special_xray_limit_impact",
    "status_order_violations",
    "tat_reconciliation",
]
