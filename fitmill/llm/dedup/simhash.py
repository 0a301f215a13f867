"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Fingerprints are deduplicated, then assigned to bounded-size partitions (cells) so that any pair within
the distance threshold shares at least one cell. Each cell is searched with a Gray-order index and emits a
spanning forest of its edges. Connected components then merges the forests. The result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.llm.common.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from fitmill.llm.common.repeated_rows import has_duplicate_ids, deduplicate_by_key
from fitmill.llm.common.tasks import (
    Columns,
    add_columns,
    map_groups,
    unique_column_name,
)
from fitmill.llm.common.words import Words
from fitmill.llm.dedup.components import connected_components, find_local_roots
from fitmill.llm.dedup.gray_index import GrayIndex
from fitmill.runtime import materialize


@dataclass(frozen=True)
class SimHashConfig:
    """Shingle size in words, maximum Hamming distance between near-duplicates, and fingerprints per task."""

    shingle_words: int = 3
    max_distance: int = 2
    cell_size: int = 32_768

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.max_distance < 0
            or self.cell_size < 2**self.max_distance
        ):
            raise ValueError(
                f"{self} needs words in a shingle, and room in a cell for 2 ** max_distance fingerprints"
            )


def with_fingerprints(
    docs: DataFrame, shingle_words: int = SimHashConfig.shingle_words
) -> DataFrame:
    """Add a bigint ``fingerprint`` column. Each bit is set if it is set in over half of the text's shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A shingle's words are joined with a single
    space and hashed with XXH64, seed 42; duplicate shingles count each time. A text with too few words is a
    single shingle. Null texts and texts without words have a fingerprint of zero.
    """
    return add_columns(
        docs,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "fingerprint bigint",
        "text",
    )


def find_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the component's smallest id) for each input row.

    Rows with null ids are matched like any other. ``component_id`` is null only if all ids in the component are null.
    """
    fingerprints = _materialize_fingerprints(docs, config)
    members = _assign_components(fingerprints, config)
    representatives = materialize(_select_representatives(members), "leaders")
    components = members.join(representatives, "root").select(
        "fingerprint", F.col("leader.doc_id").alias("component_id")
    )
    # Materialize both sides of the join so that AQE can split a skewed fingerprint across tasks.
    joined = fingerprints.join(materialize(components, "components"), "fingerprint")
    return joined.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per component, choosing the smallest id (nulls last). All columns are preserved."""
    fingerprints = _materialize_fingerprints(docs, config)
    key_col = unique_column_name(docs, "row_key")
    representatives = _select_representatives(_assign_components(fingerprints, config))

    def build_key(doc_id: Column | str, text_key: Column | str) -> Column:
        """Build a single non-null key column so that deduplication and the join share a shuffle."""
        return F.concat_ws(":", doc_id, text_key).alias(key_col)

    keyed_docs = docs.select("*", build_key("doc_id", F.xxhash64("text")))
    if has_duplicate_ids(fingerprints):
        keyed_docs = deduplicate_by_key(keyed_docs, key_col)
    return keyed_docs.join(
        representatives.select(build_key("leader.doc_id", "leader.text_key")), key_col
    ).drop(key_col)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Columns:
    words = Words(texts, lower=True)
    joined_text = words.joined()
    byte_offsets = lengths_to_offsets(words.ends - words.starts + 1)
    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = concat_ranges(words.offsets[:-1], n_shingles)
    ends = np.minimum(
        starts + shingle_words, words.offsets[lengths_to_parent_indices(n_shingles) + 1]
    )
    slices = map(
        slice, memoryview(byte_offsets[starts]), memoryview(byte_offsets[ends] - 1)
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(joined_text.__getitem__, slices), repeat(42)),
        np.uint64,
    )

    fingerprints = np.zeros(len(texts), np.uint64)
    nonempty_indices = np.flatnonzero(n_shingles)
    shingle_offsets = lengths_to_offsets(n_shingles)[nonempty_indices]
    for bit in np.arange(64, dtype=np.uint64):
        n_set = np.add.reduceat(hashes >> bit & np.uint64(1), shingle_offsets)
        fingerprints[nonempty_indices] |= (
            2 * n_set > n_shingles[nonempty_indices]
        ).astype(np.uint64) << bit
    return {"fingerprint": fingerprints.view(np.int64)}


def _materialize_fingerprints(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    df = with_fingerprints(docs.select("doc_id", "text"), config.shingle_words)
    return materialize(
        df.select("doc_id", F.xxhash64("text").alias("text_key"), "fingerprint"),
        "fingerprints",
    )


def _assign_components(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each distinct fingerprint with its ``first`` row and the ``root`` fingerprint of its component."""
    first_row = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key"))
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(first_row.alias("first")),
        "distinct-fingerprints",
    )
    search = partial(_link_bucket, max_distance=config.max_distance)
    forests = (
        map_groups(cells, "cell", search, "node bigint, root bigint")
        for cells in _generate_candidate_buckets(distinct, config)
    )
    roots = connected_components(reduce(DataFrame.union, forests)).withColumnRenamed(
        "node", "fingerprint"
    )
    members = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    return materialize(members, "members")


def _select_representatives(members: DataFrame) -> DataFrame:
    return members.groupBy("root").agg(F.min("first").alias("leader"))


def _generate_candidate_buckets(
    distinct: DataFrame, config: SimHashConfig
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``cell`` and ``fingerprint`` such that every near-duplicate pair shares a cell.

    Near-duplicates agree on at least one of ``max_distance + 1`` disjoint sets of bits, so each fingerprint is
    assigned to one bucket per set. Oversized buckets are split the same way on their remaining bits.
    """
    oversized, masks = distinct.select(
        "fingerprint", F.lit(0).cast("bigint").alias("mask")
    ), [0]
    while masks:
        mask_map = F.map_from_arrays(
            F.lit(masks),
            F.lit([_expand_mask(mask, config.max_distance) for mask in masks]),
        )
        entries = oversized.withColumn(
            "mask",
            F.explode(mask_map.cast("map<bigint, array<bigint>>")[F.col("mask")]),
        )
        entries = entries.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        buckets = materialize(entries.groupBy("mask", "bits").count(), "buckets")
        within_limit = F.col("count") <= config.cell_size
        n_entries, masks = buckets.agg(
            F.sum(F.when(within_limit, F.col("count"))),
            F.collect_set(F.when(~within_limit, F.col("mask"))),
        ).first()
        if masks:
            oversized = materialize(
                entries.join(
                    buckets.filter(~within_limit), ["mask", "bits"], "left_semi"
                ),
                "crowded",
            )
            entries = entries.join(
                buckets.filter(~within_limit), ["mask", "bits"], "left_anti"
            )
        n_cells = math.ceil((n_entries or 1) / config.cell_size)
        yield entries.select(
            F.pmod(F.xxhash64("mask", "bits"), F.lit(n_cells)).alias("cell"),
            "fingerprint",
        )


def _expand_mask(mask: int, max_distance: int) -> list[int]:
    """Split a signed 64-bit mask's unset bits into ``max_distance + 1`` bands and return the mask ORed with each."""
    bit_values = [*(1 << bit for bit in range(63)), -(1 << 63)]
    unset_bits = [value for value in bit_values if not mask & value]
    return [
        mask | sum(unset_bits[band :: max_distance + 1])
        for band in range(max_distance + 1)
    ]


def _link_bucket(cell: pa.RecordBatch, max_distance: int) -> Columns:
    fingerprints = np.unique(cell["fingerprint"].to_numpy())
    roots = find_local_roots(
        len(fingerprints), GrayIndex(fingerprints.view(np.uint64)).links(max_distance)
    )
    is_non_root = roots != np.arange(len(roots))
    return {"node": fingerprints[is_non_root], "root": fingerprints[roots[is_non_root]]}
