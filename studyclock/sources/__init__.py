"""Batch and streaming readers for the reading service's source tables."""

from studyclock.sources.feeds import Feeds
from studyclock.sources.tables import Source, Sources

__all__ = ["Feeds", "Source", "Sources"]
