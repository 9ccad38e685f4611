"""Starts streaming jobs, restarts them after failures and shuts them down gracefully."""

import logging
import threading
import time
import zlib
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from dataclasses import replace
from datetime import timedelta
from itertools import count

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pitlens.functions.time import format_interval
from pitlens.session import TRANSFER_DEFAULTS, defaults_applied, is_local
from pitlens.sinks.table import merging_in
from pitlens.sinks.warehouse import Warehouse
from pitlens.storage import SharedPath, scratch_scope
from pitlens.streaming.job import (
    BACKLOG,
    Inputs,
    Mode,
    StreamJob,
    StreamOptions,
    StreamSource,
)

log = logging.getLogger(__name__)

_UNBOUNDED_LATENESS = timedelta(days=365_000)
_STOP_GRACE_PERIOD = timedelta(seconds=20)

# Defaults captured by each query at startup. Values set on the session take precedence.
_QUERY_DEFAULTS = TRANSFER_DEFAULTS | {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# On a local disk, the default checkpoint file manager spawns several processes per file.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_query_start_lock = threading.Lock()


class BacklogClosedError(RuntimeError):
    """Raised when a job that has already finalized all its windows is given more input."""

    def __init__(self, job_name: str):
        super().__init__(
            f"{job_name} has finished its backlog and takes no more events; "
            "use a new output folder, and catch-up or live mode for input that keeps growing"
        )


class _PlanOutdatedError(RuntimeError):
    """Aborts a query before a micro-batch so that a new plan can resume from the checkpoint."""


class StreamRunner:
    """Runs jobs concurrently against one source, checkpointing them in one warehouse."""

    def __init__(
        self,
        source: StreamSource,
        warehouse: Warehouse,
        options: StreamOptions = BACKLOG,
    ):
        self._spark = warehouse.spark
        self._source = source
        self._warehouse = warehouse
        self._options = options
        self._stopping = threading.Event()
        self._housekeeping: ThreadPoolExecutor | None = None

    def run(self, *jobs: StreamJob) -> None:
        """Stop any running instances of the jobs, start the jobs and block until all terminate.

        If a job exhausts its restarts, the others are stopped and its error is raised. A keyboard
        interrupt shuts live jobs down gracefully.
        """
        query_names = {self.query_name(job) for job in jobs}
        for query in self._spark.streams.active:
            if query.name in query_names:
                log.info("stopping the earlier instance of %s", query.name)
                _stop_between_batches(query)

        self._housekeeping = ThreadPoolExecutor(1, thread_name_prefix="housekeeping")
        with self._housekeeping, ThreadPoolExecutor(
            len(jobs), thread_name_prefix="stream"
        ) as pool:
            futures = [pool.submit(self._run_job, job) for job in jobs]
            try:
                done, _ = wait(futures, return_when=FIRST_EXCEPTION)
                futures.sort(key=lambda future: future not in done)
            except KeyboardInterrupt:
                if self._options.mode is not Mode.LIVE:
                    raise
            finally:
                self.stop()
        self._stopping.clear()
        for future in futures:
            future.result()

    def stop(self) -> None:
        """Signal ``run`` to return. Live jobs drain the available input first."""
        self._stopping.set()

    def query_name(self, job: StreamJob) -> str:
        """Return the job's Spark query name, suffixed to avoid collisions across warehouses."""
        return f"{job.name}_{zlib.crc32(self._warehouse.folder.encode()):08x}"

    def _run_job(self, job: StreamJob) -> None:
        options = self._options
        was_closed = "reached" in self._end_signal(job).child_names()
        if was_closed and options.mode is not Mode.BACKLOG:
            raise BacklogClosedError(job.name)

        if options.mode is Mode.BACKLOG and options.files_per_batch and not was_closed:
            # Don't signal end of input or advance the watermark until the last file has been read.
            self._supervise(
                job, replace(options, mode=Mode.CATCH_UP, lateness=_UNBOUNDED_LATENESS)
            )
            if self._stopping.is_set():
                return
        if options.mode is Mode.BACKLOG:
            options = replace(options, files_per_batch=None)
        query = self._supervise(job, options)
        if options.mode is Mode.LIVE and self._stopping.is_set():
            self._run_query(
                job, replace(options, mode=Mode.CATCH_UP), stopping=threading.Event()
            )
        if dropped_count := _count_dropped_rows(query):
            if was_closed:
                raise BacklogClosedError(job.name)
            log.warning(
                "%s dropped %d recent updates that came too late",
                job.name,
                dropped_count,
            )

    def _supervise(self, job: StreamJob, options: StreamOptions) -> StreamingQuery:
        """Run the job to completion, restarting it from its checkpoint on failure."""
        for attempt in count(1):
            try:
                return self._run_query(job, options, self._stopping)
            except Exception as error:
                # A job that fails during initial planning is misconfigured, so retrying won't help.
                is_retryable = attempt > 1 or isinstance(error, StreamingQueryException)
                if not is_retryable or attempt > options.max_restarts:
                    raise
                log.exception(
                    "%s failed; restart %d/%d", job.name, attempt, options.max_restarts
                )
                if self._stopping.wait(options.restart_delay.total_seconds()):
                    raise

    def _run_query(
        self, job: StreamJob, options: StreamOptions, stopping: threading.Event
    ) -> StreamingQuery:
        """Run the job until it finishes, fails or is stopped, replanning if its plan goes stale."""
        while True:
            query = self._start(job, options)
            try:
                while not query.awaitTermination(1):
                    if stopping.is_set():
                        _stop_between_batches(query)
                        break
                return query
            except StreamingQueryException as error:
                if _PlanOutdatedError.__name__ not in str(error):
                    raise
                log.info("planning %s anew", job.name)

    def _start(self, job: StreamJob, options: StreamOptions) -> StreamingQuery:
        plan_dependencies = job.built_in()

        def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
            if job.built_in() != plan_dependencies:
                raise _PlanOutdatedError(job.name)
            with scratch_scope(), merging_in(self._housekeeping):
                job.sink(batch_df)

        end_signal = self._end_signal(job)
        writer = (
            job.plan(Inputs(self._source, options, end_signal))
            .writeStream.queryName(self.query_name(job))
            .outputMode(job.output_mode)
            .option(
                "checkpointLocation",
                f"{self._warehouse.checkpoint_folder(job.name)}/query",
            )
            .foreachBatch(write_batch)
        )
        if options.mode is Mode.LIVE:
            writer = writer.trigger(processingTime=format_interval(job.flush_every))
        else:
            writer = writer.trigger(availableNow=True)

        spark_conf = dict(_QUERY_DEFAULTS)
        if is_local(self._spark) and end_signal.is_local():
            num_cores = str(self._spark.sparkContext.defaultParallelism)
            spark_conf |= _LOCAL_DISK_DEFAULTS | {
                "spark.sql.shuffle.partitions": num_cores
            }
        with _query_start_lock, defaults_applied(self._spark, spark_conf):
            return writer.start()

    def _end_signal(self, job: StreamJob) -> SharedPath:
        return (
            SharedPath(self._spark, self._warehouse.checkpoint_folder(job.name))
            / "end_of_input"
        )


def _stop_between_batches(query: StreamingQuery) -> None:
    """Stop once idle or after the grace period. The next run replays an interrupted micro-batch."""
    deadline = time.monotonic() + _STOP_GRACE_PERIOD.total_seconds()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and time.monotonic() < deadline
    ):
        time.sleep(0.05)
    query.stop()


def _count_dropped_rows(query: StreamingQuery) -> int:
    return sum(
        operator.numRowsDroppedByWatermark
        for progress in query.recentProgress
        for operator in progress.stateOperators
    )
