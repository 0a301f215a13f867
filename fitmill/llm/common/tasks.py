"""Run vectorized text processing in Spark tasks on size-limited slices of Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitmill.functions.columns import with_column_no_pushdown
from fitmill.runtime import create_scratch_folder, write_file

# Intermediate arrays are tens of times larger than the text, so a slice uses about 100 MB.
# A text that exceeds this limit gets its own slice.
SLICE_BYTES = 3 * 2**20

_PACKAGE_ARCHIVE = "fitmill-modules.zip"

Columns = Mapping[str, "pa.Array | np.ndarray | list"]


def add_columns(
    rows: DataFrame,
    work: Callable[..., Columns],
    schema: str,
    *inputs: Column | str,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``work`` to slices of ``inputs``. The first input is the text.

    All other columns stay in the JVM, and no shuffle is needed.
    """
    ship_package(rows.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)
    input_names = [f"input_{i}" for i in range(len(inputs))]

    @F.arrow_udf(output_schema)
    def process_slices(
        input_batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        # Spark passes a single input as an array and multiple inputs as a tuple.
        batches = (
            pa.record_batch(
                list(arrays) if len(input_names) > 1 else [arrays], input_names
            )
            for arrays in input_batches
        )
        for batch in slice_batches(batches, input_names[0], slice_size):
            yield to_record_batch(work(*batch.columns), arrow_schema).to_struct_array()
        # Release unused memory so the worker does not hold it while waiting to be reused.
        pa.default_memory_pool().release_unused()

    result_col = unique_column_name(rows, "result")
    rows = with_column_no_pushdown(rows, result_col, process_slices(*inputs))
    return rows.withColumns(
        {name: F.col(result_col)[name] for name in output_schema.names}
    ).drop(result_col)


def map_slices(
    rows: DataFrame, work: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Slice the input by ``text`` size, apply ``work`` to each slice and return the resulting rows."""
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            to_record_batch(work(batch), arrow_schema)
            for batch in slice_batches(batches, "text")
        )

    return rows.mapInArrow(process_slices, schema)


def map_groups(
    rows: DataFrame, key: str, work: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``work`` to each group and return the resulting rows. The caller must limit the group sizes."""
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [to_record_batch(work(pa.concat_batches(group.to_batches())), arrow_schema)]
        )

    return rows.groupBy(key).applyInArrow(process_group, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``size`` bytes or list elements in ``column``. An oversized row gets its own slice."""
    for batch in batches:
        values = batch.column(column)
        row_sizes = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        offsets = np.concatenate([[0], np.cumsum(row_sizes.fill_null(0).to_numpy())])
        start = 0
        while start < len(batch):
            end = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from named arrays, ordered and cast to match ``schema``."""

    def to_arrow_array(
        values: pa.Array | np.ndarray | list, data_type: pa.DataType
    ) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application, so it need not be installed there."""
    sc = spark.sparkContext
    if any(path.endswith(_PACKAGE_ARCHIVE) for path in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, module in _modules(resources.files("fitmill"), "fitmill"):
            archive.writestr(name, module.read_bytes())
    archive_path = f"{create_scratch_folder(spark, 'package')}/{_PACKAGE_ARCHIVE}"
    write_file(spark, archive_path, buffer.getvalue())
    sc.addPyFile(archive_path)


def _modules(folder: Traversable, prefix: str) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
