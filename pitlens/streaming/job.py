"""Streaming job definitions, run options and input streams."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from enum import Enum
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, timestamp_micros, window, window_time

from pitlens.functions.time import format_interval, to_micros
from pitlens.operators.relational import union_all
from pitlens.operators.windows import group_by_window
from pitlens.rules import ALLOWED_LATENESS
from pitlens.schemas import EVENT_TABLES
from pitlens.storage import SharedPath

END_OF_TIME = datetime(9999, 1, 1, tzinfo=UTC)


class Mode(Enum):
    """Controls when a job stops and how open windows are handled at the end of input."""

    BACKLOG = "backlog"
    """Treat the input as complete: no row is late, every window closes, and the job stops."""

    CATCH_UP = "catch-up"
    """Process the available input and stop. Open windows carry over to the next run."""

    LIVE = "live"
    """Run until stopped."""


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for streaming jobs.

    Attributes:
        lateness: watermark delay relative to the latest event.
        files_per_batch: maximum input files per micro-batch; defaults to all available files.
    """

    mode: Mode = Mode.BACKLOG
    lateness: timedelta = ALLOWED_LATENESS
    files_per_batch: int | None = None
    max_restarts: int = 10
    restart_delay: timedelta = timedelta(seconds=15)


BACKLOG = StreamOptions()


class StreamSource(Protocol):
    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an input table as a streaming DataFrame."""


class Inputs:
    """Input streams for a single run of a job."""

    def __init__(
        self, source: StreamSource, options: StreamOptions, end_signal: SharedPath
    ):
        self._source = source
        self._options = options
        self._end_signal = end_signal
        self._watermarks = 0

    def table(self, name: str) -> DataFrame:
        return self._source.stream(name, self._options.files_per_batch)

    def events(self) -> DataFrame:
        """Return the union of the four event streams."""
        return union_all(*(self.table(name) for name in EVENT_TABLES))

    def watermarked(
        self, events: DataFrame, emit_delay: timedelta = timedelta()
    ) -> DataFrame:
        """Add a watermarked ``event_time`` column to the events.

        ``emit_delay`` shifts ``event_time`` forward without advancing the watermark any further.

        Spark has no notion of end-of-stream, so the final windows of a backlog would stay open.
        To close them, a signal file is unioned into the stream as a sentinel row at ``END_OF_TIME``.
        The sentinel advances the watermark past all events and is then filtered out.
        """
        self._end_signal.make_folder()
        if self._options.mode is Mode.BACKLOG:
            self._end_signal.publish_text("reached", "end of input\n")
        sentinel = events.sparkSession.readStream.text(str(self._end_signal))
        emit_time = timestamp_micros(col("event_us") + to_micros(emit_delay))
        timestamped = union_all(
            events.withColumn("event_time", emit_time),
            sentinel.select(lit(END_OF_TIME).alias("event_time")),
        )
        self._watermarks += 1
        return (
            timestamped.withWatermark(
                "event_time", format_interval(self._options.lateness + emit_delay)
            )
            # observe() blocks predicate pushdown, so no filter can drop the sentinel early.
            .observe(
                f"input_{self._watermarks}", count("event_us").alias("events")
            ).where(col("event_time") < lit(END_OF_TIME))
        )


def deduplicate_stream(
    watermarked: DataFrame, per: timedelta | None = None
) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row once the watermark passes it.

    With ``per``, rows are buffered in tumbling windows of that duration, and late rows are accepted
    until the window closes. This uses an aggregation instead of ``dropDuplicates`` because it
    combines duplicates before the shuffle, so a burst of redeliveries cannot overload one task.
    """
    dedup_columns = [name for name in watermarked.columns if name != "event_time"]
    if per is None:
        return watermarked.groupBy(*dedup_columns, "event_time").count().drop("count")
    windowed = watermarked.groupBy(
        *dedup_columns, window("event_time", format_interval(per))
    ).count()
    return windowed.select(*dedup_columns, window_time("window").alias("event_time"))


def deduplicate_per_window(watermarked: DataFrame) -> DataFrame:
    """Emit each distinct row once per sliding ``window`` that was still open when it arrived."""
    dedup_columns = [name for name in watermarked.columns if name != "event_time"]
    return group_by_window(watermarked, *dedup_columns).count().drop("count")


@dataclass(frozen=True)
class StreamJob:
    """A named streaming query.

    Attributes:
        plan: builds the streaming DataFrame; it is called again on every restart.
        sink: writes one micro-batch. It must be idempotent because failed batches are retried.
        flush_every: the micro-batch trigger interval in live mode.
        built_in: returns the current state of a dependency that ``plan`` reads only once. If that
            state changes, the plan is rebuilt before the next micro-batch is processed.
    """

    name: str
    plan: Callable[[Inputs], DataFrame]
    sink: Callable[[DataFrame], object]
    output_mode: str = "append"
    flush_every: timedelta = timedelta(seconds=2)
    built_in: Callable[[], object] = lambda: None

    def prefixed(self, prefix: str) -> "StreamJob":
        """Return a copy with a prefixed name, giving it the separate checkpoint each sink needs."""
        return replace(self, name=f"{prefix}_{self.name}")


def build_timer_job(
    spark: SparkSession, name: str, interval: timedelta, action: Callable[[], object]
) -> StreamJob:
    """Build a live job that runs ``action`` at startup and every ``interval`` via a Spark trigger."""
    rate_reader = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    return StreamJob(
        name, lambda _: rate_reader.load(), lambda _: action(), flush_every=interval
    )
