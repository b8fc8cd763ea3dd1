"""Retry logic for unreachable sources and failed writes."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from time import sleep
from typing import TypeVar

from studyclock.sources.schemas import SchemaMismatch

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class RetryPolicy:
    """Retry count and delay for a failed step. Spark handles task-level retries itself."""

    retries: int = 2
    delay_seconds: float = 10

    def call(self, name: str, func: Callable[[], Result]) -> Result:
        """Call `func` with retries, else raise its last error. `SchemaMismatch` is not retried."""
        for _ in range(self.retries):
            try:
                return func()
            except SchemaMismatch:
                raise
            except Exception as error:
                log.warning(
                    "%s: trying again in %s s after: %s",
                    name,
                    self.delay_seconds,
                    error,
                )
                sleep(self.delay_seconds)
        return func()
