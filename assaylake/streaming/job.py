"""Base class for streaming jobs: checkpointing, query startup and backlog processing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from assaylake.plans.lake import Lake
from assaylake.session import temporary_settings
from assaylake.sources.parquet import ParquetTable
from assaylake.streaming.inbox import LandingZone


class StreamJob(ABC):
    """Streaming queries from a landing zone into a lake, which also stores their checkpoints.

    A job resumes where the previous run on the same lake stopped. Spark may then replay the last
    micro-batch, so every sink is idempotent for a given batch id.
    """

    # Spark SQL settings applied when the job's queries start.
    settings: dict[str, str] = {}

    def __init__(self, inbox: LandingZone, lake: Lake):
        self.inbox = inbox
        self.lake = lake

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def batch_table(self, zone: str, name: str, schema: str) -> ParquetTable:
        """Return a lake table partitioned by batch id, so a replay can overwrite its partition."""
        return self.lake.table(
            zone, name, f"{schema}, batch_id bigint", partition_by="batch_id"
        )

    def start(self, **trigger_options) -> list[StreamingQuery]:
        """Start the queries, passing `trigger_options` to `DataStreamWriter.trigger`."""
        with temporary_settings(self.lake.spark, self.settings):
            return [
                writer.trigger(**trigger_options).start(
                    checkpointLocation=f"{self.lake.root}/checkpoints/{name}"
                )
                for name, writer in self.writers().items()
            ]

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def append_stream_to_table(
    table: ParquetTable, stream_df: DataFrame
) -> DataStreamWriter:
    """Return a writer that appends a stream to a table using Spark's exactly-once file sink."""
    return stream_df.writeStream.format("parquet").option("path", table.path)
