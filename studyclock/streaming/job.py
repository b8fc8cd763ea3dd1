"""Base class and shared helpers for the streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from studyclock.session import cached
from studyclock.settings import DEFAULTS, Settings
from studyclock.sinks.table import VersionedTable, Tags
from studyclock.sources import Feeds, Source, Sources

# Either a landing folder, or a mapping from table name to a streaming DataFrame from any connector.
Streams = Feeds | Mapping[str, DataFrame]

_BATCH_TAG = "batch"


class StreamJob(ABC):
    """A Structured Streaming query that incrementally updates the tables under `destination`.

    Feeds deliver rows at least once and sometimes days late, and no row may be lost. A watermark
    would drop late rows, and without one the state store would hold the full history on the
    executors. State is therefore kept in tables, and each micro-batch reads and writes only the
    keys it affects.

    After a failure, Spark replays the last micro-batch with the same batch id. Every job's `apply`
    must be idempotent, regardless of where it was interrupted.

    Args:
        destination: The folder for the job's tables and checkpoint, which must be kept together.
        source: The static tables, for jobs that perform lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        source: Source | None = None,
        settings: Settings = DEFAULTS,
    ):
        self.spark = spark
        self.destination = destination
        self.settings = settings
        self._source = source

    @abstractmethod
    def prepare(self, streams: Streams) -> DataFrame:
        """Build the single input stream for `apply`, with only the rows and columns it needs."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(
        self, streams: Streams, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint.

        Args:
            trigger_interval: The time between micro-batches, such as "1 minute". If omitted, the
                query processes all available data and then stops.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(streams)
            .writeStream.foreachBatch(self._apply_cached)
            .option("checkpointLocation", f"{self.destination}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def tables(self) -> Sources:
        """Reload the static tables so that each micro-batch sees their latest files."""
        if self._source is None:
            raise ValueError(
                f"{type(self).__name__} needs a source for its plain tables"
            )
        return Sources(self.spark, self._source)

    def _apply_cached(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.apply(batch_df, batch_id)


def batch_tags(batch_id: int) -> Tags:
    """Return the batch id tag to commit atomically with a non-idempotent update, such as a sum."""
    return {_BATCH_TAG: str(batch_id)}


def is_batch_committed(table: VersionedTable, batch_id: int) -> bool:
    """Return whether a table written with `batch_tags` has already committed this batch."""
    return int(table.current().tags.get(_BATCH_TAG, -1)) >= batch_id
