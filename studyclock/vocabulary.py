"""Codes written by the source systems. Matching is case- and whitespace-sensitive."""

ACTIVE = "ACTIVE"
ON_HOLD = "ON_HOLD"
ASSIGNED = "ASSIGNED"
RELEASED = "RELEASED"
OPENED = "OPENED"
REPORTED = "REPORTED"
REWORK = "REWORK"
COMPLETED = "COMPLETED"
REOPENED = "REOPENED"
MERGED = "MERGED"
DELETED = "DELETED"

REMOVING_STATUSES = (MERGED, DELETED)
CLOSING_STATUSES = (*REMOVING_STATUSES, COMPLETED)
OPEN_STATUSES = (
    ACTIVE,
    ON_HOLD,
    ASSIGNED,
    RELEASED,
    OPENED,
    REPORTED,
    REWORK,
    REOPENED,
)
KNOWN_STATUSES = (*OPEN_STATUSES, *CLOSING_STATUSES)

# Quality check outcomes: internal before completion, external (EQC) in the later audit.
APPROVED = "APPROVED"
REJECTED = "REJECTED"
EQC_APPROVED = "EQC_APPROVED"
EQC_REJECTED = "EQC_REJECTED"

REJECTIONS = (REJECTED, EQC_REJECTED)
EXTERNAL_DECISIONS = (EQC_APPROVED, EQC_REJECTED)
DECISIONS = (APPROVED, REJECTED, *EXTERNAL_DECISIONS)

MAIN_MODALITIES = ("XRAY", "CT", "MRI", "NM")
KNOWN_MODALITIES = (*MAIN_MODALITIES, "US", "MG")
