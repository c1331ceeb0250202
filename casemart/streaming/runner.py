"""Trigger configuration and ``foreachBatch`` execution for streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from casemart.workspace import scratch_scope


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming query.

    By default the query processes all available data in one batch and stops. ``files_per_batch`` limits batch size.
    Set ``every`` to a processing-time interval such as ``"5 minutes"`` to keep the query running.
    """

    files_per_batch: int | None = None
    every: str | None = None

    def source_options(self) -> dict[str, int]:
        """Return the reader options for a file source."""
        return (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )

    def run(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        out_dir: str,
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its ID, resuming from the checkpoint in ``out_dir``."""
        batch_handler = scratch_scope()(process_batch)
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(batch_handler).trigger(**trigger)
        query = writer.option("checkpointLocation", f"{out_dir}/checkpoint").start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


DEFAULT_TRIGGER = Pace()
