"""Base classes and helpers for the streaming jobs.

Changes and payments must be processed however late they arrive, which rules out a watermark, and
without one Spark's state store would grow without bound. The jobs therefore keep their state in
Parquet tables. Each micro-batch is written once under its batch name, which makes replays
idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from duebook.functions.expressions import literal
from duebook.schema import INVOICE_CHANGE_SCHEMA, to_ddl
from duebook.settings import DEFAULT_SETTINGS, Settings
from duebook.sizing import is_small
from duebook.sources.batch_tables import BatchLog
from duebook.sources.pinned_settings import pin_settings
from duebook.sources.scratch import scratch_scope


def read_parquet_stream(
    spark: SparkSession,
    input_path: str,
    column_types: Mapping[str, str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders."""
    reader = spark.readStream.schema(to_ddl(column_types)).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_path)


class StreamingJob(ABC):
    """A streaming job that stores its tables and checkpoint in one folder.

    On restart it resumes from the checkpoint, or fails if the settings differ from its first run.
    """

    INBOX_LAYOUT = INVOICE_CHANGE_SCHEMA

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
    ):
        self._spark = spark
        self._folder = folder
        self._settings = settings

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or ``availableNow`` by default."""
        self._pin_settings()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer(stream).option(
            "checkpointLocation", f"{self._folder}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def run(self, stream: DataFrame, every: str | None = None) -> DataFrame:
        """Call ``start``, wait for the query to terminate, and return the job's result."""
        self.start(stream, every).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last committed micro-batch."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the stream writer for the job's sink."""

    def _pin_settings(self) -> None:
        pin_settings(self._spark, self._folder, self._settings)


class MicroBatchJob(StreamingJob):
    """A streaming job that updates its tables from each micro-batch."""

    @abstractmethod
    def process(self, batch: DataFrame, name: str) -> None:
        """Process one micro-batch. After a restart, the last batch may be replayed with the same name."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        @scratch_scope()
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self.process(batch, f"{batch_id:012d}")

        return stream.writeStream.foreachBatch(process_batch)


def filter_to_batch_range(
    history: DataFrame, batch: DataFrame, column: str, margin: int = 0
) -> DataFrame:
    """Filter history to the batch's range in a date or integer column, widened by ``margin``.

    The bounds are pushed down to the Parquet scan, which skips older files using their statistics,
    so a micro-batch reads only as far back as its oldest record requires. A small history is
    returned unfiltered.
    """
    if is_small(history):
        return history
    batch_min, batch_max = batch.selectExpr(f"min({column})", f"max({column})").first()
    if batch_min is None:
        return history.limit(0)
    return history.where(
        f"{column} BETWEEN {literal(batch_min)} - {margin} AND {literal(batch_max)} + {margin}"
    )


def append_deduplicated(
    table: BatchLog, name: str, df: DataFrame, key: str
) -> DataFrame:
    """Append and return the distinct rows whose numeric key is not in any earlier batch."""
    table.combine(before=name)
    existing_keys = filter_to_batch_range(table.before(name), df, key).select(key)
    return table.append(name, df.distinct().join(existing_keys, key, "left_anti"))


def overwrite_once(table: BatchLog, name: str, df: DataFrame) -> None:
    """Overwrite the table with ``df``, unless this batch has already been committed."""
    table.append(name, df, replaces=table.batches())
