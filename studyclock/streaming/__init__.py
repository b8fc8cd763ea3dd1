"""Structured Streaming jobs that update worklists, counts and alerts between hourly batch runs."""

from studyclock.streaming.alerts import BreachAlerts, RepeatRejections
from studyclock.streaming.reports import LatestReport, ReaderSessions, ReportResponses
from studyclock.streaming.statuses import HourlyActivity, StatusIngest
from studyclock.streaming.worklists import PendingCases, UnassignedAlerts

__all__ = [
    "BreachAlerts",
    "HourlyActivity",
    "LatestReport",
    "PendingCases",
    "ReaderSessions",
    "RepeatRejections",
    "ReportResponses",
    "StatusIngest",
    "UnassignedAlerts",
]
