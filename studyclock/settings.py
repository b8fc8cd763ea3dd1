"""Shared job settings: the reporting date, the hospital group and the service-level rules."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta

# The run timestamp and hospital group for the sample data. Scheduled runs override these.
SAMPLE_CLOCK = datetime(2024, 3, 24, 18, 0, 0)
SAMPLE_CLIENT_TEXT = "ondravel"

# Turnaround limits in minutes by modality code, matched as a substring of a study's modality.
TAT_LIMITS = (("XRAY", 60), ("CT", 180), ("MRI", 240), ("NM", 1440))


@dataclass(frozen=True)
class Settings:
    """Configuration for a reporting run.

    Attributes:
        as_of: The last reporting date. Jobs never read the system clock, so runs are reproducible.
        client_text: Case-insensitive site name substring that selects the hospital group's sites.
        automated_readers: The account ids of the automated readers.
        tat_limits: Pairs of a modality code and its turnaround limit in minutes.
        special_xray_limit: The agreed limit for contrast x-rays, overridden by the general limit.
        link_base: The base URL that a study id is appended to when building its case link.
    """

    as_of: date = SAMPLE_CLOCK.date()
    client_text: str = SAMPLE_CLIENT_TEXT
    automated_readers: tuple[int, ...] = (101, 102, 103, 104, 105, 106, 107)
    tat_limits: tuple[tuple[str, int], ...] = TAT_LIMITS
    special_xray_limit: int = 180
    link_base: str = "https://cases.example/"

    @property
    def month_start(self) -> date:
        return self.as_of.replace(day=1)

    @property
    def next_month_start(self) -> date:
        return (self.month_start + timedelta(days=31)).replace(day=1)

    @property
    def month_end(self) -> date:
        return self.next_month_start - timedelta(days=1)

    @property
    def previous_month_end(self) -> date:
        return self.month_start - timedelta(days=1)

    @property
    def cut(self) -> datetime:
        """The cutoff timestamp: midnight at the end of `as_of`."""
        return datetime.combine(self.as_of + timedelta(days=1), time.min)

    @property
    def clock(self) -> datetime:
        """The default run timestamp: `as_of` at the time of day of `SAMPLE_CLOCK`."""
        return datetime.combine(self.as_of, SAMPLE_CLOCK.time())

    def on(self, as_of: date) -> Settings:
        """Return a copy with a different `as_of` date."""
        return replace(self, as_of=as_of)

    def a_month_earlier(self) -> Settings:
        """Return a copy with `as_of` moved back one month, clamped to that month's last day."""
        end = self.previous_month_end
        return self.on(end.replace(day=min(self.as_of.day, end.day)))


DEFAULTS = Settings()
