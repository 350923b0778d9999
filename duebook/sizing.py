"""Task sizing thresholds and query plan statistics available before execution.

These values affect execution plans but never results. PySpark has no public API for them, so
this is the only module that reads a DataFrame's plan from the JVM.
"""

from functools import lru_cache
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from duebook.sources.filesystem import Location

TASK_ROWS_SETTING = "spark.duebook.taskRows"
DEFAULT_TASK_ROWS = 250_000

# Sources larger than this many bytes times the task row limit are treated as large without a count.
_STORED_BYTES_PER_ROW = 32
_MAX_FILES_TO_COUNT = 256
_COMPRESSION_EXTENSIONS = (".bz2", ".deflate", ".gz", ".lz4", ".snappy", ".zst")

# Physical operators that produce the same rows in the same order on every task attempt.
_DETERMINISTIC_OPERATORS = {
    "BroadcastHashJoinExec",
    "FileSourceScanExec",
    "FilterExec",
    "GenerateExec",
    "ProjectExec",
    "UnionExec",
}


def task_rows(spark: SparkSession) -> int:
    """Return the row count below which splitting work across tasks is not worth the overhead."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def is_small(rows: DataFrame) -> bool:
    """Return whether every source table is known to fit a single task, by size and row count.

    This does not trigger a job: Parquet metadata gives row counts regardless of compression ratio.
    Compressed text and sources of unknown size are treated as large.
    """
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return all(
        _is_small_source(rows.sparkSession, source) for source in _seq_to_list(sources)
    )


def _is_small_source(spark: SparkSession, source: JavaObject) -> bool:
    max_rows = task_rows(spark)
    size = source.stats().sizeInBytes()
    if size > max_rows * _STORED_BYTES_PER_ROW:
        return False
    if source.nodeName() != "LogicalRelation":
        return True
    files = tuple(source.relation().inputFiles())
    if len(files) > _MAX_FILES_TO_COUNT or any(
        file.endswith(_COMPRESSION_EXTENSIONS) for file in files
    ):
        return False
    is_parquet = source.relation().fileFormat().shortName() == "parquet"
    return not is_parquet or _count_parquet_rows(spark, files, size) <= max_rows


@lru_cache(maxsize=256)
def _count_parquet_rows(spark: SparkSession, files: tuple[str, ...], size: int) -> int:
    """Sum Parquet row counts. ``size`` is only a cache key, so rewritten files are recounted."""
    return sum(Location(spark, unquote(file)).parquet_rows() for file in files)


def max_split_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes that one task should read from a file."""
    return spark._jconf.filesMaxPartitionBytes()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a plain scan, this is the file size."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto broadcast join threshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def row_spreader(rows: DataFrame) -> str:
    """Return a SQL expression that separates equal rows, for use as a join salt or sort tiebreaker.

    It must be deterministic across task retries, or rows could be dropped or duplicated. Row
    position is stable when reading directly from files. After a shuffle, row order is not, so only
    the partition ID is safe; that suffices because the shuffle has already distributed the rows.
    """
    if not is_small(rows) and _is_deterministic(rows._jdf.queryExecution().sparkPlan()):
        return "monotonically_increasing_id()"
    return "spark_partition_id()"


def _is_deterministic(operator: JavaObject) -> bool:
    is_allowlisted = operator.getClass().getSimpleName() in _DETERMINISTIC_OPERATORS
    return is_allowlisted and all(
        map(_is_deterministic, _seq_to_list(operator.children()))
    )


def _seq_to_list(scala_seq: JavaObject) -> list[JavaObject]:
    return [scala_seq.apply(index) for index in range(scala_seq.size())]


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small DataFrame so that expensive per-row work does not run in one task."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(parallelism) if is_small(rows) else rows
