"""File stream source and checkpoint management for streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tradeyard.runtime import filesystem
from tradeyard.runtime.journal import Journal
from tradeyard.runtime.session import session_settings
from tradeyard.schemas import Schema

# Takes a micro-batch and its load ID. On restart, an unfinished batch is replayed with the same ID.
BatchHandler = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class Inbox:
    """Input folder, checkpoint location and trigger settings for a streaming job.

    Attributes:
        folder: input folder, scanned recursively. Files must be complete when they appear.
        state_dir: checkpoint directory on shared storage. Each job needs its own.
        batch_bytes: approximate input size per micro-batch, so a backlog is split into batches.
        poll_seconds: if set, run continuously with this trigger interval. By default the job
            processes the available files and returns, which suits scheduled runs.
    """

    folder: str
    state_dir: str
    batch_bytes: int = 256 * 1024**3
    poll_seconds: int | None = None

    def stream(
        self,
        spark: SparkSession,
        schema: Schema,
        file_format: str = "parquet",
        **options: str,
    ) -> DataFrame:
        """Return a streaming DataFrame over the files in the input folder."""
        filesystem.require_disjoint_paths(spark, self.folder, self.state_dir)
        return spark.readStream.load(
            filesystem.escape_glob(self.folder),
            file_format,
            schema,
            recursiveFileLookup=True,
            maxBytesPerTrigger=self.batch_bytes,
            # By default, Spark skips files that are more than a week older than the newest file.
            maxFileAge="36500d",
            **options,
        )

    def process(
        self,
        stream_df: DataFrame,
        handler: BatchHandler,
        output_mode: str = "append",
        settings: Mapping[str, str] | None = None,
    ) -> None:
        """Call ``handler`` on each micro-batch of ``stream_df``, resuming from the checkpoint."""
        spark = stream_df.sparkSession
        journal = _get_checkpoint_journal(spark, self.state_dir)
        if journal.latest() is None:
            reset_inbox(spark, self.state_dir)
        checkpoint_id = journal.latest()["reading"]
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .option(
                "checkpointLocation", filesystem.join(self.state_dir, checkpoint_id)
            )
            .foreachBatch(
                lambda batch_df, batch_id: handler(
                    batch_df, f"{checkpoint_id}-{batch_id}"
                )
            )
        )
        if self.poll_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.poll_seconds} seconds")
        # The query copies the session config on start, so the overrides are only needed here.
        with session_settings(spark, settings or {}):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def reset_inbox(spark: SparkSession, state_dir: str) -> None:
    """Start a new checkpoint so the next run reprocesses all files. Existing output is kept."""
    _get_checkpoint_journal(spark, state_dir).append({"reading": uuid.uuid4().hex})


def _get_checkpoint_journal(spark: SparkSession, state_dir: str) -> Journal:
    """Return the journal of checkpoint IDs, one per reset. The latest record is the active one."""
    return Journal(spark, filesystem.join(state_dir, "readings"))
