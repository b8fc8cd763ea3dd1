"""Batch jobs that write tables: loading, validating, publishing, exporting and archiving."""

from studyclock.jobs.archive import archive_closed_studies
from studyclock.jobs.backfill import backfill_case_history
from studyclock.jobs.deidentify import export_deidentified_cases
from studyclock.jobs.findings import load_model_findings
from studyclock.jobs.groups import refresh_all_groups
from studyclock.jobs.load import load_source_tables
from studyclock.jobs.pending_lists import export_pending_sheet, publish_site_reports
from studyclock.jobs.publish import (
    report_case_detail,
    report_in_out,
    report_pending_cases,
    report_qc_reject,
    summary_qc_reject,
    summary_volume_tat,
)
from studyclock.jobs.refresh import refresh_all_reports, refresh_month_rollover
from studyclock.jobs.statements import close_group_statements
from studyclock.jobs.status_history import study_status_intervals
from studyclock.jobs.validate import validate_studies
from studyclock.jobs.workbook import publish_workbook

__all__ = [
    "archive_closed_studies",
    "backfill_case_history",
    "close_group_statements",
    "export_deidentified_cases",
    "export_pending_sheet",
    "load_model_findings",
    "load_source_tables",
    "publish_site_reports",
    "publish_workbook",
    "refresh_all_groups",
    "refresh_all_reports",
    "refresh_month_rollover",
    "report_case_detail",
    "report_in_out",
    "report_pending_cases",
    "report_qc_reject",
    "study_status_intervals",
    "summary_qc_reject",
    "summary_volume_tat",
    "validate_studies",
]
