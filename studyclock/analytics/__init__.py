"""Turnaround, backlog, volume, quality and automation analytics across all sites."""

from studyclock.analytics.automation import (
    automation_funnel,
    automation_time_savings,
    classification_outcomes,
    skip_reason_ranking,
)
from studyclock.analytics.backlog import (
    backlog_by_hour,
    pending_ageing,
    site_peak_backlog,
)
from studyclock.analytics.estimates import (
    approx_busiest_keys,
    approx_distinct_patients,
    approx_rolling_patients,
    approx_tat_percentiles,
)
from studyclock.analytics.followup import (
    critical_finding_delays,
    pending_deadlines,
    reopened_cases,
)
from studyclock.analytics.patients import patient_record_groups, repeat_imaging
from studyclock.analytics.quality import (
    qc_audit_sample,
    qc_reviewer_activity,
    reader_scorecard,
    rework_after_rejection,
)
from studyclock.analytics.staffing import assignment_churn, shift_coverage
from studyclock.analytics.turnaround import (
    breach_rate_rolling,
    completion_curve,
    month_to_date_comparison,
    site_breach_outliers,
    tat_percentiles,
    tat_stage_breakdown,
    volume_tat_rollup,
    worst_breaches_per_site,
)
from studyclock.analytics.volume import (
    exams_ordered_together,
    hourly_volume_by_modality,
    volume_anomalies,
)
from studyclock.analytics.workflow import status_transitions

__all__ = [
    "approx_busiest_keys",
    "approx_distinct_patients",
    "approx_rolling_patients",
    "approx_tat_percentiles",
    "assignment_churn",
    "automation_funnel",
    "automation_time_savings",
    "backlog_by_hour",
    "breach_rate_rolling",
    "classification_outcomes",
    "completion_curve",
    "critical_finding_delays",
    "exams_ordered_together",
    "hourly_volume_by_modality",
    "month_to_date_comparison",
    "patient_record_groups",
    "pending_ageing",
    "pending_deadlines",
    "qc_audit_sample",
    "qc_reviewer_activity",
    "reader_scorecard",
    "reopened_cases",
    "repeat_imaging",
    "rework_after_rejection",
    "shift_coverage",
    "site_breach_outliers",
    "site_peak_backlog",
    "skip_reason_ranking",
    "status_transitions",
    "tat_percentiles",
    "tat_stage_breakdown",
    "volume_anomalies",
    "volume_tat_rollup",
    "worst_breaches_per_site",
]
