"""File sources and the base class shared by the streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from cotaste.sources.paths import join_path, is_single_file
from cotaste.sources.text import LINE_END, source_file_name

BYTES_PER_BATCH = 64 * 1024**3


def table_stream(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet file or directory as a stream. `schema` is required if the directory is still empty."""
    # The file source only accepts a directory or a glob, so pass a single file as a glob that matches only that file.
    source_path = f"{path[:-1]}[{path[-1]}]" if is_single_file(spark, path) else path
    source_schema = schema or spark.read.parquet(path, recursiveFileLookup=True).schema
    return (
        _create_file_stream_reader(spark, bytes_per_batch)
        .schema(source_schema)
        .parquet(source_path)
    )


def text_stream(
    spark: SparkSession, path: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Read a directory of text files as a stream of (file_name, line) rows."""
    lines_df = _create_file_stream_reader(spark, bytes_per_batch).text(
        path, lineSep=LINE_END
    )
    return lines_df.select(source_file_name(), "value").toDF("file_name", "line")


def _create_file_stream_reader(
    spark: SparkSession, bytes_per_batch: int
) -> DataStreamReader:
    """Create a reader that includes nested files and files over a week old, which Spark silently skips by default."""
    return spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch,
        maxFileAge="36500d",
        recursiveFileLookup=True,
    )


class StreamJob(ABC):
    """Base class for jobs that write each micro-batch to persistent tables.

    On restart, Spark replays the last batch with the same ID and rows. `process` must therefore be
    idempotent to guarantee exactly-once processing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(
        self, stream_df: DataFrame, *, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Trigger at interval `every` (e.g. "5 minutes"), or run until caught up if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            stream_df.writeStream.foreachBatch(self.process)
            .outputMode("update")
            .option("checkpointLocation", join_path(self.path, "checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the main table."""
        self.start(stream_df).awaitTermination()
        return self.read()
