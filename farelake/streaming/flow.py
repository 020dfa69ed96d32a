"""Orchestrate a lake's streams as one pipeline, either as a scheduled run or continuously."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql.streaming import StreamingQuery

from farelake.operators.layers import DEFAULT_BOUNDS, PickupBounds
from farelake.schemas import GREEN
from farelake.sources.drop_folder import FILES_PER_BATCH
from farelake.sources.topic import MESSAGES_PER_BATCH, Topic
from farelake.sources.zones import load_zones
from farelake.storage.folders import Folder
from farelake.storage.lake import Lake
from farelake.streaming import medallion
from farelake.streaming.control import Pace, await_completion, running
from farelake.streaming.medallion import (
    FILE_INGEST,
    GOLD_STREAM,
    GREEN_INGEST,
    SILVER_STREAM,
    TOPIC_INGEST,
)

log = logging.getLogger(__name__)

# In dependency order, upstream first. Streams within a stage are independent of each other.
_STAGES = ((FILE_INGEST, GREEN_INGEST, TOPIC_INGEST), (SILVER_STREAM,), (GOLD_STREAM,))
STREAMS = tuple(name for stage in _STAGES for name in stage)


class MissingZonesError(RuntimeError):
    """Raised when the zones are not loaded, since the silver stream would permanently skip every trip."""


class BatchLimits(NamedTuple):
    """Maximum input per micro-batch for each stream. None derives the limit from the number of cores."""

    drop_files: int = FILES_PER_BATCH
    messages: int = MESSAGES_PER_BATCH
    bronze_files: int | None = None
    silver_files: int | None = None
    # Replaces ``silver_files`` when a watermark is set, because batches must then contain whole commits.
    commits: int = 32


@dataclass(frozen=True)
class Flow:
    """Streaming pipeline from a drop folder, a topic or both, through bronze and silver into gold.

    ``streams`` selects the streams this process runs, so that the others can run elsewhere. ``lateness`` is
    a watermark delay such as "1 day": gold evicts an hour's state that long after it ends and drops late trips.
    With ``additive``, the gold stream is stateless, so trips can be purged and fields added without a rebuild.
    """

    lake: Lake
    drop: Folder | None = None
    topic: Topic | None = None
    bounds: PickupBounds = DEFAULT_BOUNDS
    limits: BatchLimits = BatchLimits()
    streams: Sequence[str] = STREAMS
    lateness: str | None = None
    additive: bool = False
    green_drop: Folder | None = None

    def __post_init__(self) -> None:
        if self.lateness and (self.additive or self.limits.silver_files):
            raise ValueError(
                "under a lateness limit gold keeps state, and its batches are limited by commits"
            )

    def run_afresh(self, zone_lookup_path: str) -> dict[str, int]:
        """Create empty tables, load the zones from the CSV file at ``zone_lookup_path``, and call ``run_once``."""
        self.lake.set_up()
        load_zones(self.lake, zone_lookup_path)
        return self.run_once()

    def run_once(self, count_rows: bool = True) -> dict[str, int]:
        """Process all available input through to gold, and return the bronze and silver row counts.

        Counting scans both tables regardless of input size. If ``count_rows`` is False, the result is empty.
        """
        for stage in _STAGES:
            with self._started(stage, Pace.ONCE) as queries:
                await_completion(*queries)
        if not count_rows:
            return {}
        counts = {
            "bronze": self.lake.bronze.read().count(),
            "silver": self.lake.silver.read().count(),
        }
        log.info("bronze has %(bronze)d rows and silver %(silver)d", counts)
        return counts

    @contextmanager
    def live(self, trigger: Pace = Pace.LIVE) -> Iterator[list[StreamingQuery]]:
        """Run all streams until the context exits, by default every second. Yields the queries upstream first."""
        with self._started(STREAMS, trigger) as queries:
            yield queries

    @contextmanager
    def _started(
        self, names: Sequence[str], trigger: Pace
    ) -> Iterator[list[StreamingQuery]]:
        with running() as queries:
            for name in names:
                if name in self.streams and (query := self._start(name, trigger)):
                    queries.append(query)
            yield queries

    def _start(self, name: str, trigger: Pace) -> StreamingQuery | None:
        """Start the named stream, or return None for an ingest stream with no configured source."""
        lake, limits = self.lake, self.limits
        if name == FILE_INGEST:
            return self.drop and medallion.ingest_files(
                self.drop, lake.bronze, trigger, limits.drop_files
            )
        if name == GREEN_INGEST:
            green_folder = self.green_drop
            return green_folder and medallion.ingest_files(
                green_folder, lake.bronze, trigger, limits.drop_files, GREEN
            )
        if name == TOPIC_INGEST:
            return self.topic and medallion.ingest_topic(
                self.topic, lake.bronze, trigger, limits.messages
            )
        if name == GOLD_STREAM and self.lateness:
            return medallion.aggregate_recent_hours(
                lake.silver, lake.gold, trigger, self.lateness, limits.commits
            )
        if name == GOLD_STREAM:
            start_gold = (
                medallion.add_to_gold if self.additive else medallion.total_gold
            )
            return start_gold(lake.silver, lake.gold, trigger, limits.silver_files)
        if lake.zones.edition < 0:
            raise MissingZonesError(
                f"load the zones of {lake.root.path} before starting its silver stream"
            )
        return medallion.refine_silver(
            lake.bronze,
            lake.zones,
            lake.silver,
            trigger,
            self.bounds,
            limits.bronze_files,
        )
