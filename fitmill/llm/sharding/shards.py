"""Partition documents into shards of near-equal byte size, each covering a bounding box in metadata space.

Each shard holds a narrow range of languages, sources and lengths, so readers that filter on these can skip most
shards. Computing the assignment reads the texts once, never shuffles them, and uses only built-in Spark functions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fitmill.errors import wrap_write_errors
from fitmill.functions.columns import quoted, with_column_no_pushdown
from fitmill.llm.common.expressions import coalesce_to_empty
from fitmill.llm.sharding.kd_tree import build_kd_tree
from fitmill.runtime import materialize

DIMENSIONS = ("n_chars", "lang", "source")
TARGET_BYTES = 2**30
RECORD_OVERHEAD_BYTES = 8
# Duplicate texts stay in one shard unless their total size exceeds this fraction of a shard.
MAX_GROUP_SHARE = 0.02
ROWS_PER_RUN = 100_000

# A key is a coordinate followed by a text hash as a tiebreaker. For a group of duplicate texts that
# may be split, the low bits of the hash are salted with the document id.
_COORDINATE_BITS = 14
_TIE_BITS = 48
_MEMBER_BITS = 24


def assign_shards(
    docs: DataFrame,
    n_shards: int | None = None,
    target_bytes: int = TARGET_BYTES,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``text_key``, ``shard`` and ``slot`` for each input row.

    If ``n_shards`` is omitted, it is derived from ``target_bytes``. A document's size is its UTF-8 byte length
    plus 8. A shard deviates from the mean size by at most the largest document or ``MAX_GROUP_SHARE``, whichever
    is greater; rows with the same id and text count as one document. A shard can therefore be empty only next to
    a document as large as a shard. ``slot`` is the row's zero-based position within its shard, in hash order.

    Numeric dimensions are log-scaled and others are hashed; null, NaN and infinite numbers are treated as 0.
    Duplicate texts use the metadata of the document with the lowest id. The result does not depend on the
    order or partitioning of the rows.
    """
    points = materialize(_build_points(docs, dimensions), "points")
    coordinates = [F.col("coordinates")[index] for index in range(len(dimensions))]
    total_bytes, lows, highs = points.agg(
        F.coalesce(F.sum("size"), F.lit(0)),
        F.array(*map(F.min, coordinates)),
        F.array(*map(F.max, coordinates)),
    ).first()
    if n_shards is None:
        n_shards = max(1, math.ceil(total_bytes / target_bytes))
    extents = [(low or 0.0, high or 0.0) for low, high in zip(lows, highs)]
    keyed = materialize(
        _with_keys(points, extents, MAX_GROUP_SHARE * total_bytes / max(n_shards, 1)),
        "keyed-points",
    )
    tree = build_kd_tree(keyed, len(dimensions), total_bytes, n_shards)
    sharded = _with_slots(
        with_column_no_pushdown(keyed, "shard", tree.part()).drop("keys")
    )
    return sharded.select("doc_id", "size", "text_crc32", "text_key", "shard", "slot")


def write_shards(docs: DataFrame, assignment: DataFrame, folder: str) -> None:
    """Write the documents to a new folder as Parquet, partitioned into ``shard=N`` subfolders by ``assignment``."""
    join_key = F.struct("doc_id", _text_key().alias("text_key"))
    columns = F.struct(
        *(quoted(name) for name in docs.columns if name.lower() != "shard")
    )
    shards = assignment.select(
        F.struct("doc_id", "text_key").alias("key"), "shard"
    ).distinct()
    sharded = (
        docs.select(join_key.alias("key"), columns.alias("document"))
        .join(shards, "key")
        .select("document.*", "shard")
    )
    with wrap_write_errors(folder):
        sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)


def _text_key() -> Column:
    return F.xxhash64(coalesce_to_empty("text"))


def _build_points(docs: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    def to_coordinate(name: str) -> Column:
        if not isinstance(docs.schema[name].dataType, NumericType):
            return F.xxhash64(quoted(name)).cast("double")
        value = F.col(quoted(name)).cast("double")
        return F.when(
            F.abs(value) < math.inf, F.signum(value) * F.log1p(F.abs(value))
        ).otherwise(0.0)

    text_bytes = coalesce_to_empty("text").cast("binary")
    return docs.select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        _text_key().alias("text_key"),
        F.array(*map(to_coordinate, dimensions)).alias("coordinates"),
    )


def _with_keys(
    points: DataFrame, extents: Sequence[tuple[float, float]], max_group_bytes: float
) -> DataFrame:
    groups = points.groupBy("text_key").agg(
        F.min(F.struct("doc_id", "coordinates")).coordinates.alias("coordinates"),
        (F.sum("size") > max_group_bytes).alias("may_split"),
    )
    # With both sides materialized, AQE skew join handling splits a very common text across many tasks.
    joined = points.drop("coordinates").join(
        materialize(groups, "equal-texts"), "text_key"
    )
    salt = F.when(
        F.col("may_split"),
        F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _MEMBER_BITS),
    ).otherwise(0)
    tiebreaker = F.shiftrightunsigned("text_key", 64 - _TIE_BITS).bitwiseXOR(salt)

    def build_key(index: int, low: float, high: float) -> Column:
        scaled = (
            (F.col("coordinates")[index] - low)
            / ((high - low) or 1.0)
            * (2**_COORDINATE_BITS - 1)
        )
        return F.shiftleft(F.floor(scaled), _TIE_BITS) + tiebreaker

    keys = F.array(*(build_key(index, *extent) for index, extent in enumerate(extents)))
    return joined.withColumn("keys", keys).drop("coordinates", "may_split")


def _with_slots(sharded: DataFrame) -> DataFrame:
    """Number each shard's rows by sorting bounded-size runs and offsetting each by the preceding runs' row counts."""
    max_shard_rows = (
        sharded.groupBy("shard").count().agg(F.max("count")).first()[0] or 1
    )
    sort_key = F.xxhash64("doc_id", "text_key")
    sharded = sharded.withColumn(
        "run", F.pmod(sort_key, F.lit(math.ceil(max_shard_rows / ROWS_PER_RUN)))
    )
    rows_before = F.sum("count").over(
        Window.partitionBy("shard").orderBy("run")
    ) - F.col("count")
    offsets = (
        sharded.groupBy("shard", "run").count().withColumn("rows_before", rows_before)
    )
    rank_in_run = F.row_number().over(
        Window.partitionBy("shard", "run").orderBy(sort_key, "doc_id")
    )
    return sharded.join(offsets, ["shard", "run"]).withColumn(
        "slot", F.col("rows_before") + rank_in_run - 1
    )
