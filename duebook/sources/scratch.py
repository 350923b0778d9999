"""Intermediate tables in the cluster's shared checkpoint folder.

Unlike cached blocks, a materialized table survives the loss of the executors that computed it, and
reads benefit from column pruning.
"""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from duebook.sizing import is_small
from duebook.sources.filesystem import Location, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder accessible to all executors and return its path.

    It is deleted when the enclosing ``scratch_scope`` exits or, without one, on application exit.
    """
    return _create_temp_folder(spark, _cleanup.get()).path


def _create_temp_folder(
    spark: SparkSession, cleanup_stack: ExitStack | None
) -> TemporaryFolder:
    scratch_root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not scratch_root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        scratch_root = tempfile.gettempdir()
    folder = TemporaryFolder(spark, scratch_root)
    if cleanup_stack:
        cleanup_stack.callback(folder.remove)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in a ``with`` block or decorated function when it exits.

    Use this for steps that persist their results elsewhere. Without it, a job that repeats such a
    step, such as a streaming job, would gradually fill the checkpoint folder.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup.reset, _cleanup.set(cleanup_stack))
        yield


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows as a Parquet table, overwriting any existing one, and read it back."""
    Location(rows.sparkSession, path).require_replaceable()
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the rows to a scratch table and read them back, truncating their lineage."""
    return store(rows, f"{create_scratch_folder(rows.sparkSession)}/rows")


class WorkingTable:
    """A scratch table for iterative state, where each new version deletes the previous one.

    It belongs to the ``scratch_scope`` in which it was created. Each iteration can therefore use a
    nested scope to clean up its intermediate tables without deleting the new version.
    """

    def __init__(self):
        self._cleanup = _cleanup.get()
        self._folder: TemporaryFolder | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write and return a new version. DataFrames derived from the previous one become unreadable."""
        previous_folder, self._folder = self._folder, _create_temp_folder(
            rows.sparkSession, self._cleanup
        )
        new_version = store(rows, f"{self._folder.path}/rows")
        if previous_folder:
            previous_folder.remove()
        return new_version


def reusable(rows: DataFrame) -> DataFrame:
    """Materialize the rows for reuse, unless their inputs are small enough to recompute them."""
    return rows if is_small(rows) else materialize(rows)
