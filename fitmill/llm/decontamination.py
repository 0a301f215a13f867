"""Detect and remove benchmark contamination in training documents, using one FM-index per shard.

A shard is a few megabytes of documents, indexed in the task that reads them. Benchmark n-grams are
looked up with backward search, their occurrences are located using a sampled suffix array, and
overlapping matches are merged into spans. The documents are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitmill.llm.common.arrays import (
    count_pairs,
    group_into_lists,
    lengths_to_offsets,
    concat_ranges,
)
from fitmill.llm.common.spans import (
    SPANS_TYPE,
    WordSpans,
    remove_spans,
    count_span_words,
)
from fitmill.llm.common.tasks import add_columns, unique_column_name
from fitmill.llm.common.words import ALPHANUMERIC, Words
from fitmill.llm.fm.index import FmIndex
from fitmill.llm.fm.suffixes import Suffixes
from fitmill.runtime import materialize

WINDOW_WORDS = 10
BENCHMARK_BLOCK_BYTES = 8 * 2**20

_MATCHES_TYPE = (
    f"struct<n_words: bigint, hit_spans: {SPANS_TYPE}, item_ids: array<string>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with the spans that match the ``text`` of a benchmark item.

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each item
    is split into n-grams of ``window`` words; a shorter item is a single n-gram. A document word counts as
    a hit if it is part of a matching n-gram. Adds the columns ``n_words``, ``n_hit``, ``hit_spans`` and
    ``item_ids`` (the distinct ids of the matched items, as sorted strings).

    Null and empty texts have no words in either input. An item with a null ``item_id`` produces hits but is
    omitted from ``item_ids``. Rows are processed independently, so ids may be null or duplicated. A benchmark
    larger than ``block_bytes`` is searched one block at a time, with the same result.
    """
    matches_col = unique_column_name(docs, "findings")
    docs = _with_benchmark_matches(docs, matches_col, benchmark, window, block_bytes)
    docs = docs.withColumns(
        {
            name: F.col(matches_col)[name]
            for name in ("n_words", "hit_spans", "item_ids")
        }
    )
    return docs.withColumn("n_hit", count_span_words("hit_spans")).drop(matches_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Remove the spans detected by ``find_contamination`` and drop documents that become blank as a result.

    The schema is preserved, and documents without a match are unchanged.
    """
    matches_col = unique_column_name(docs, "findings")
    docs = _with_benchmark_matches(docs, matches_col, benchmark, window, block_bytes)
    return remove_spans(
        docs.withColumn(matches_col, F.col(matches_col).hit_spans), matches_col
    )


class BenchmarkNgrams:
    """The distinct n-grams in a set of benchmark items, each mapped to the items that contain it."""

    def __init__(self, items: pa.Table, window: int):
        words = Words(items["text"].combine_chunks(), ALPHANUMERIC, lower=True)
        self._item_ids = items["item_id"].combine_chunks()
        self._vocabulary = words.vocabulary
        self._word_ids = words.ids
        starts = concat_ranges(
            words.offsets[:-1], np.maximum(words.counts - window + 1, words.counts > 0)
        )
        item_indices = words.text_numbers[starts]
        lengths = np.minimum(words.counts[item_indices], window)
        positions = np.arange(window)
        padded = np.where(
            positions < lengths[:, None],
            words.ids.take(starts[:, None] + positions, mode="clip"),
            -1,
        )
        _, first_indices, ngram_indices = np.unique(
            padded, axis=0, return_index=True, return_inverse=True
        )
        self._starts = starts[first_indices]
        self._lengths = lengths[first_indices]
        ngrams, self._item_numbers, _ = count_pairs(ngram_indices, item_indices)
        self._item_offsets = lengths_to_offsets(
            np.bincount(ngrams, minlength=len(first_indices))
        )

    def find(self, shard: Words) -> tuple[WordSpans, pa.ListArray]:
        """Index a shard and return all n-gram occurrences and the matched item ids for each text."""
        index = FmIndex(Suffixes(shard))
        shard_word_ids = (
            pc.index_in(self._vocabulary, shard.vocabulary).fill_null(-1).to_numpy()
        )
        ngrams, starts = index.locate(
            index.search(shard_word_ids[self._word_ids], self._starts, self._lengths)
        )
        text_indices, matched_ngrams, _ = count_pairs(
            shard.text_numbers[starts], ngrams
        )
        n_items = np.diff(self._item_offsets)[matched_ngrams]
        item_indices = self._item_numbers[
            concat_ranges(self._item_offsets[matched_ngrams], n_items)
        ]
        text_indices, item_indices, _ = count_pairs(
            np.repeat(text_indices, n_items), item_indices
        )
        item_ids = group_into_lists(
            self._item_ids.take(item_indices), text_indices, len(shard.counts)
        )
        return WordSpans(starts, starts + self._lengths[ngrams]), item_ids


def _with_benchmark_matches(
    docs: DataFrame, column: str, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    if window < 1:
        raise ValueError(f"A window needs at least one word, not {window}")
    docs = docs.withColumn(
        column, F.struct(F.lit(0), F.array(), F.array()).cast(_MATCHES_TYPE)
    )
    for i, items in enumerate(_blocks(benchmark, block_bytes)):
        docs = _search_block(
            materialize(docs, "searched") if i else docs,
            column,
            BenchmarkNgrams(items, window),
        )
    return docs


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition the distinct benchmark items into blocks with a target size of ``block_bytes``."""
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .filter(F.col("text") != "")
        .distinct()
    )
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws("", "item_id", "text")))).first()[0]
        or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)
    for block in range(n_blocks):
        yield items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        ).toArrow()


def _search_block(docs: DataFrame, column: str, ngrams: BenchmarkNgrams) -> DataFrame:
    """Search for one benchmark block's n-grams and merge the matches with those already in ``column``."""
    broadcast_ngrams = docs.sparkSession.sparkContext.broadcast(ngrams)
    block_col = unique_column_name(docs, "latest")

    def search_shard(
        texts: pa.Array, previous_spans: pa.ListArray
    ) -> dict[str, pa.Array]:
        shard = Words(texts, ALPHANUMERIC, lower=True)
        occurrences, item_ids = broadcast_ngrams.value.find(shard)
        spans = occurrences.union(WordSpans.from_spans(previous_spans, shard)).to_spans(
            shard
        )
        fields = {"n_words": shard.counts, "hit_spans": spans, "item_ids": item_ids}
        return {block_col: pa.record_batch(fields).to_struct_array()}

    docs = add_columns(
        docs,
        search_shard,
        f"{block_col} {_MATCHES_TYPE}",
        "text",
        F.col(column).hit_spans,
    )
    item_ids = F.sort_array(
        F.array_compact(
            F.array_union(F.col(column).item_ids, F.col(block_col).item_ids)
        )
    )
    return docs.withColumn(
        column, F.col(block_col).withField("item_ids", item_ids)
    ).drop(block_col)
