"""Tables that are updated incrementally from batches of new rows instead of fully recomputed."""

from studyclock.incremental.case_detail import CaseDetailTable, describe_changes
from studyclock.incremental.current_rows import CurrentTurnaround, StatusMilestones
from studyclock.incremental.pending_list import PendingList

__all__ = [
    "CaseDetailTable",
    "CurrentTurnaround",
    "PendingList",
    "StatusMilestones",
    "describe_changes",
]
