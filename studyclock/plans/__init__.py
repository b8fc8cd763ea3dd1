"""DataFrame plans for the reports and the study-level facts they are built from."""

from studyclock.plans.studies import (
    study_labels,
    study_latest_report,
    study_ordered_exams,
    study_rejections,
)

__all__ = [
    "study_labels",
    "study_latest_report",
    "study_ordered_exams",
    "study_rejections",
]
