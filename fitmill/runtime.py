"""Utilities for multi-pass jobs: shared scratch and output storage, caching and small local DataFrames."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitmill.errors import ConfigurationError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OUTPUT_SETTING = "spark.fitmill.output.dir"

MIN_ROWS_PER_TASK = 16_000
EVEN_OUT_BELOW_ROWS_PER_CORE = 250_000
# Data is already balanced if no partition far exceeds the mean rows per task and there are few partitions per task.
MAX_SHARES_PER_PARTITION = 1.1
MAX_PARTITIONS_PER_TASK = 2
# Each concurrent fit caches its own working set.
MAX_CONCURRENT_JOBS = 3

Item = TypeVar("Item")
Result = TypeVar("Result")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch folder that all executors can access. It is deleted when the application exits.

    The folder is created under ``spark.checkpoint.dir``. That setting is optional only in local
    mode, which falls back to the system temp directory.
    """
    folder = f"{_shared_root(spark)}/fitmill-{purpose}-{uuid.uuid4().hex}"
    file_system, path = _hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def output_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the default path for persistent output, which is never deleted.

    Each data directory gets a subfolder of ``spark.fitmill.output.dir``, by default a sibling of the scratch folders.
    """
    root = (
        spark.conf.get(OUTPUT_SETTING, None) or f"{_shared_root(spark)}/fitmill-output"
    )
    source_uri = qualify_path(spark, data_dir)
    return f"{root.rstrip('/')}/{uuid.uuid5(uuid.NAMESPACE_URL, source_uri).hex[:12]}/{name}"


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir():
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ConfigurationError(
            f"Set {CHECKPOINT_SETTING} to a folder shared by all executors"
        )
    return Path(tempfile.gettempdir()).as_uri()


class RunScopedFolder:
    """A uniquely named subfolder that only the current run writes to and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._file_system, self._path = _hadoop_path(spark, self.path)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)


def write_parquet_atomically(rows: DataFrame, location: str) -> None:
    """Atomically create or replace one Parquet file from a small DataFrame, so readers never see a partial write."""
    spark = rows.sparkSession
    file_system, target = _hadoop_path(spark, location)
    target = file_system.makeQualified(target)
    staging = RunScopedFolder(spark, target.getParent().toString(), "_staging")
    try:
        rows.repartition(1).write.option("maxRecordsPerFile", 0).parquet(staging.path)
        (part_file,) = file_system.globStatus(
            _hadoop_path(spark, f"{staging.path}/part-*")[1]
        )
        hadoop = spark._jvm.org.apache.hadoop.fs
        rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(
            target.toUri(), spark._jsc.hadoopConfiguration()
        )
        file_context.rename(part_file.getPath(), target, rename_options)
    finally:
        staging.remove()


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the path exists and is a file."""
    file_system, path = _hadoop_path(spark, location)
    return file_system.isFile(path)


def path_exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists. Supports any file system Spark can read."""
    file_system, path = _hadoop_path(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a fully qualified URI so other libraries resolve the path to the same file system as Spark."""
    file_system, path = _hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a small file without overwriting. Supports any file system Spark can write to."""
    file_system, path = _hadoop_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)


def commit_folder(writer: DataFrameWriter, parent: str, prefix: str) -> str:
    """Write Parquet to a new, uniquely named subfolder that ``list_committed_folders`` returns once committed."""
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
        folder
    )
    return folder


def list_committed_folders(
    spark: SparkSession, parent: str, marker: str = "_SUCCESS"
) -> list[str]:
    """List committed subfolders. Failed writes leave no ``marker`` file and are excluded."""
    file_system, marker_glob = _hadoop_path(spark, f"{parent}/*/{marker}")
    return sorted(
        status.getPath().getParent().toString()
        for status in file_system.globStatus(marker_glob)
    )


def _hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back.

    This truncates the lineage: expensive or nondeterministic steps run only once, and the result
    survives executor loss.
    """
    spark = rows.sparkSession
    folder = f"{create_scratch_folder(spark, purpose)}/rows"
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def with_cloned_session(
    rows: DataFrame, conf_overrides: Mapping[str, object]
) -> DataFrame:
    """Rebind a batch or streaming DataFrame to a clone of its session with the given config overrides."""
    spark = rows.sparkSession
    view = f"fitmill_{uuid.uuid4().hex}"
    session = spark.newSession()
    for key, value in (spark.conf.getAll | dict(conf_overrides)).items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    rows.createGlobalTempView(view)
    try:
        return session.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. An already cached DataFrame stays cached."""
    level = rows.storageLevel
    if level.useMemory or level.useDisk:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def rebalance_partitions(
    rows: DataFrame, n_rows: int, fullest_partition: int | None = None
) -> DataFrame:
    """Repartition a small training set evenly across cores before repeated scans.

    Small datasets typically come from a single file or from filtering thousands of files. Large
    datasets already use every core and are not shuffled. The shuffle is also skipped if
    ``fullest_partition``, the largest partition's row count, is given and shows the data is balanced.
    """
    spark = rows.sparkSession
    if n_rows >= spark.sparkContext.defaultParallelism * EVEN_OUT_BELOW_ROWS_PER_CORE:
        return rows
    n_tasks = useful_tasks(spark, n_rows)
    is_balanced = (
        fullest_partition is not None
        and fullest_partition <= MAX_SHARES_PER_PARTITION * n_rows / n_tasks
    )
    # Always repartition for a single task: Spark then plans no exchange in any later pass.
    if (
        n_tasks > 1
        and is_balanced
        and rows.rdd.getNumPartitions() <= MAX_PARTITIONS_PER_TASK * n_tasks
    ):
        return rows
    return rows.repartition(n_tasks)


def row_number_in_partition() -> Column:
    """Return the 1-based row number within each partition, derived from the lower 33 bits of Spark's row IDs."""
    return F.monotonically_increasing_id() % 2**33 + 1


def useful_tasks(spark: SparkSession, n_rows: int) -> int:
    """Return a task count, capped at the default parallelism, with enough rows per task to amortize startup cost."""
    return max(
        1, min(spark.sparkContext.defaultParallelism, n_rows // MIN_ROWS_PER_TASK)
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side data via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def with_constants(rows: DataFrame, values: Mapping[str, float | None]) -> DataFrame:
    """Add table-level values as literal double columns, avoiding a join."""
    return rows.withColumns(
        {name: F.lit(value).cast("double") for name, value in values.items()}
    )


def map_concurrently(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``work`` to each item in a thread pool so independent Spark jobs can use otherwise idle executors."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]
