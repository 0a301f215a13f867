"""Write a corpus as one stream of token ids in compressed binary files, and read it back.

The output folder contains the data files (see ``plane_format``) under ``ids``, and a Parquet ``manifest`` that
lists them with their offsets in the stream. Each task attempt uses unique file names, and the manifest is written
last, from the attempts that Spark accepted, so partial files left by a lost executor are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.errors import OutputError, wrap_read_errors, wrap_write_errors
from fitmill.llm.common.arrays import binary_array, run_starts
from fitmill.llm.common.tasks import ship_package, slice_batches
from fitmill.llm.tokens.plane_format import Layout, PlaneReader, PlaneWriter
from fitmill.llm.tokens.text_encoder import TextEncoder
from fitmill.operators.running_totals import running_totals
from fitmill.runtime import materialize, path_exists, qualify_path

TOKENS_PER_FILE = 2**25
TOKENS_PER_BATCH = 2**21

_FILES_SCHEMA = (
    "file string, sequence bigint, n_documents bigint, n_tokens bigint, n_bytes bigint"
)
_MANIFEST_SCHEMA = (
    "file string, start bigint, n_documents bigint, n_tokens bigint, n_bytes bigint"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    layout: Layout = Layout(),
    file_tokens: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize every document and write the token ids to a new folder, in ascending order of ``doc_id``.

    Null ids sort first, and ties are broken by a hash of the text. Null text is treated as empty, other columns
    are ignored, and empty input produces an empty manifest. Files roll over at a document boundary soon after
    reaching ``file_tokens`` tokens. The bit width of the ids is the minimum that fits the vocabulary.
    """
    spark = docs.sparkSession
    if path_exists(spark, f"{folder}/manifest"):
        raise OutputError(f"Cannot write {folder}: it already holds token files")
    ship_package(spark)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    ids_uri = qualify_path(spark, f"{folder}/ids")
    layout = replace(layout, id_bits=encoder.id_bits)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_files(
            slice_batches(batches, "text"),
            ids_uri,
            broadcast_encoder.value,
            layout,
            file_tokens,
        )

    # Sort before tokenizing: token ids are larger than the text, and range sampling would compute them twice.
    sorted_docs = docs.select(
        F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("text_key")
    )
    sorted_docs = sorted_docs.repartitionByRange(
        "doc_id", "text_key"
    ).sortWithinPartitions("doc_id", "text_key")
    with wrap_write_errors(folder):
        files = materialize(
            sorted_docs.mapInArrow(write_partition, _FILES_SCHEMA), "token-files"
        )
        totals = running_totals(files, [], "sequence", {"tokens": F.col("n_tokens")})
        manifest = files.join(totals, "sequence").withColumn(
            "start", F.col("tokens_upto") - F.col("tokens")
        )
        manifest.select(
            "file", "start", "n_documents", "n_tokens", "n_bytes"
        ).write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file: its name under ``ids``, ``start`` offset, and document, token and byte counts."""
    with wrap_read_errors(folder):
        return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, stream offset ``start``, ``n_tokens``, and ``ids`` as ``<u4`` bytes."""
    ship_package(spark)
    manifest = read_manifest(spark, folder).select("file", "start")
    ids_uri = qualify_path(spark, f"{folder}/ids")

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_file(f"{ids_uri}/{entry['file']}", entry["start"])

    one_file_per_task = manifest.repartitionByRange(max(manifest.count(), 1), "start")
    return one_file_per_task.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _write_files(
    batches: Iterator[pa.RecordBatch],
    ids_uri: str,
    encoder: TextEncoder,
    layout: Layout,
    file_tokens: int,
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(ids_uri)
    partition_id = TaskContext.get().partitionId()
    for file_index, first_batch in enumerate(batches):
        file_name = f"{partition_id:06}-{file_index:04}-{uuid.uuid4().hex}.planes"
        file_system.create_dir(folder)
        with file_system.open_output_stream(f"{folder}/{file_name}") as stream:
            writer = PlaneWriter(stream, layout)
            for batch in chain([first_batch], batches):
                writer.append(batch["doc_id"], *encoder.encode(batch["text"]))
                if writer.n_tokens >= file_tokens:
                    break
            writer.finish()
            file_stats = {
                "n_documents": writer.n_documents,
                "n_tokens": writer.n_tokens,
                "n_bytes": stream.tell(),
            }
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "file": file_name,
                    "sequence": partition_id << 32 | file_index,
                    **file_stats,
                }
            ]
        )


def _read_file(file_uri: str, file_start: int) -> Iterator[pa.RecordBatch]:
    file_system, path = FileSystem.from_uri(file_uri)
    with file_system.open_input_file(path) as file:
        reader = PlaneReader(file)
        batch_starts = np.flatnonzero(
            run_starts(reader.offsets[:-1] // TOKENS_PER_BATCH)
        ).tolist()
        for start, end in zip(batch_starts, [*batch_starts[1:], len(reader.doc_ids)]):
            offsets = reader.offsets[start : end + 1]
            content = (
                reader.read(offsets[0], offsets[-1]).astype("<u4", copy=False).tobytes()
            )
            yield pa.record_batch(
                {
                    "doc_id": reader.doc_ids[start:end],
                    "start": file_start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": binary_array(content, 4 * (offsets - offsets[0])).cast(
                        pa.binary()
                    ),
                }
            )
