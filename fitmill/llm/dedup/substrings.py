"""Find and remove substrings that also occur in an earlier document, using one FM-index per shard.

Querying every shard with every document would be quadratic in the corpus size, so the data is partitioned
by content: texts are split into overlapping passages and sharded by anchor, which puts all identical
windows in the same shard. Within a shard, an FM-index of the passages computes their matching statistics
against earlier documents, and matches of at least one window are reported.

Three optimizations keep shards small. Passages whose anchor occurs in only one document are filtered out.
Identical passages are deduplicated. Finally, passages with a skewed anchor that would overflow a shard,
such as a boilerplate line in many different contexts, are searched recursively as separate texts with longer
anchors. The longest possible anchor is the whole window, which has only one distinct passage.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitmill.llm.common.repeated_rows import has_duplicate_ids, deduplicate_by_key
from fitmill.llm.common.spans import (
    SPANS_TYPE,
    WordSpans,
    remove_spans,
    count_span_words,
)
from fitmill.llm.common.tasks import (
    add_columns,
    map_groups,
    map_slices,
    unique_column_name,
)
from fitmill.llm.common.words import Words
from fitmill.llm.dedup.passages import (
    PASSAGES_SCHEMA,
    PASSAGE_TEXTS_SCHEMA,
    REPEATS_SCHEMA,
    cut_passages,
    match_shard,
    quote_passages,
)
from fitmill.runtime import materialize

WINDOW_WORDS = 50
WORDS_PER_SHARD = 300_000


def find_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, words_per_shard: int = WORDS_PER_SHARD
) -> DataFrame:
    """Add ``repeat_spans`` and their total word count, ``n_removed``, to each document.

    Words are split on ASCII whitespace and compared without normalization. A word is in a span if it is part of
    ``window`` consecutive words that also occur in a document with a smaller ``doc_id``. All windows are
    compared against the original input. Null, empty and short texts have no spans. Rows with the same id are
    not matched against each other, and rows with a null id are excluded from matching on both sides.
    """
    return _with_spans(docs, "repeat_spans", window, words_per_shard).withColumn(
        "n_removed", count_span_words("repeat_spans")
    )


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, words_per_shard: int = WORDS_PER_SHARD
) -> DataFrame:
    """Remove the spans detected by ``find_repeats`` and drop documents that become blank as a result.

    The schema is preserved, and documents without a duplicate span are unchanged.
    """
    spans_col = unique_column_name(docs, "spans")
    return remove_spans(
        _with_spans(docs, spans_col, window, words_per_shard), spans_col
    )


def _with_spans(
    docs: DataFrame, column: str, window: int, words_per_shard: int
) -> DataFrame:
    if not 1 <= window <= words_per_shard:
        raise ValueError(
            f"A window needs between 1 and {words_per_shard} words, not {window}"
        )
    key = unique_column_name(docs, "text_key")
    matches_col = unique_column_name(docs, "runs")
    docs = docs.withColumn(key, F.xxhash64("text"))
    finder = _DuplicateSpanFinder(
        window, math.ceil(window / 3), words_per_shard, has_duplicate_ids(docs)
    )
    docs = _join_distinct_parts(
        docs, key, finder.repeats(docs.select("doc_id", "text", key), key), matches_col
    ).drop(key)

    def merge_spans(texts, matches):
        words = Words(texts)
        return {column: WordSpans.from_spans(matches, words).to_spans(words)}

    matched_text = F.when(F.col(matches_col).isNotNull(), F.col("text"))
    return add_columns(
        docs, merge_spans, f"{column} {SPANS_TYPE}", matched_text, matches_col
    ).drop(matches_col)


@dataclass(frozen=True)
class _DuplicateSpanFinder:
    window: int
    anchor_words: int
    words_per_shard: int
    rows_may_repeat: bool

    def repeats(self, texts: DataFrame, key: str) -> DataFrame:
        """Return ``REPEATS_SCHEMA`` rows for texts identified by ``doc_id`` and the ``key`` column."""
        passages = self._shared_passages(texts.withColumnRenamed(key, "text_key"))
        first = F.min(F.struct("doc_id", "text_key", "word_start", "word_end"))
        distinct = passages.groupBy("anchor", "digest").agg(
            first.alias("first"), F.max("doc_id").alias("last_doc")
        )
        distinct = materialize(
            distinct.select("anchor", "digest", "first.*", "last_doc"),
            "distinct-passages",
        )

        # The matches for a passage's last document apply to all of its documents except the first.
        doc_bounds = distinct.select(
            "anchor", "digest", F.col("doc_id").alias("first_doc"), "last_doc"
        )
        lookup_id = F.when(
            F.col("doc_id") == F.col("first_doc"), F.col("first_doc")
        ).otherwise(F.col("last_doc"))
        matches = self._match(texts, key, distinct).toDF(
            "stand_in", "digest", "from_word", "to_word"
        )
        occurrences = passages.join(doc_bounds, ["anchor", "digest"]).withColumn(
            "stand_in", lookup_id
        )
        return occurrences.join(matches, ["stand_in", "digest"]).select(
            "doc_id",
            "text_key",
            (F.col("word_start") + F.col("from_word")).alias("word_start"),
            (F.col("word_start") + F.col("to_word")).alias("word_end"),
        )

    def _shared_passages(self, texts: DataFrame) -> DataFrame:
        """Return the passages whose anchor occurs in more than one document.

        Both sides of the join are materialized so that AQE can split a skewed anchor across tasks.
        """
        split = partial(
            cut_passages, window=self.window, anchor_words=self.anchor_words
        )
        passages = materialize(
            map_slices(
                texts.filter(F.col("doc_id").isNotNull()), split, PASSAGES_SCHEMA
            ),
            "passages",
        )
        anchors = passages.groupBy("anchor").agg(
            (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
        )
        shared_anchors = materialize(
            anchors.filter("is_shared").select("anchor"), "shared-anchors"
        )
        return materialize(
            passages.join(shared_anchors, "anchor", "left_semi"), "shared-passages"
        )

    def _match(self, texts: DataFrame, key: str, distinct: DataFrame) -> DataFrame:
        """Return ``REPEATS_SCHEMA`` rows for the first and last documents of each distinct passage, keyed by digest."""
        anchor_sizes = distinct.groupBy("anchor").agg(
            F.sum(F.col("word_end") - F.col("word_start")).alias("load")
        )
        anchor_sizes = materialize(anchor_sizes, "anchor-loads")
        within_limit = F.col("load") <= self.words_per_shard
        n_words, n_skewed = anchor_sizes.agg(
            F.sum(F.when(within_limit, F.col("load"))), F.count_if(~within_limit)
        ).first()

        def extract_texts(anchors: DataFrame) -> DataFrame:
            passages = distinct.join(anchors, "anchor", "left_semi")
            extracted = map_slices(
                _join_distinct_parts(texts, key, passages, "wanted", "inner"),
                quote_passages,
                PASSAGE_TEXTS_SCHEMA,
            )
            return (
                deduplicate_by_key(extracted, "anchor", "digest")
                if self.rows_may_repeat
                else extracted
            )

        shard = F.pmod(
            F.xxhash64("anchor"),
            F.lit(math.ceil((n_words or 1) / self.words_per_shard)),
        )
        sharded = (
            extract_texts(anchor_sizes.filter(within_limit))
            .withColumn("shard", shard)
            .drop("anchor")
        )
        matches = map_groups(
            sharded, "shard", partial(match_shard, window=self.window), REPEATS_SCHEMA
        )
        if not n_skewed:
            return matches
        doc_id = F.explode(F.array_distinct(F.array("first_doc", "last_doc"))).alias(
            "doc_id"
        )
        skewed = materialize(
            extract_texts(anchor_sizes.filter(~within_limit)).select(
                doc_id, "text", "digest"
            ),
            "crowded-passages",
        )
        finder = replace(
            self,
            anchor_words=self.window - (self.window - self.anchor_words) // 4,
            rows_may_repeat=False,
        )
        return matches.unionByName(finder.repeats(skewed, "digest"))


def _join_distinct_parts(
    texts: DataFrame, key: str, parts: DataFrame, column: str, how: str = "left"
) -> DataFrame:
    """Join each text to an array of its distinct ``parts`` rows. The array size is bounded by the text's word count."""
    fields = [name for name in parts.columns if name not in ("doc_id", "text_key")]
    id_col = unique_column_name(texts, "listed_id")
    key_col = unique_column_name(texts, "listed_key")
    grouped = (
        parts.groupBy("doc_id", "text_key")
        .agg(F.collect_set(F.struct(*fields)))
        .toDF(id_col, key_col, column)
    )
    # A null-safe comparison adds no filter to the scan of texts, so all joins against it can reuse one shuffle.
    join_condition = F.col("doc_id").eqNullSafe(F.col(id_col)) & (
        F.col(key) == F.col(key_col)
    )
    return texts.join(grouped, join_condition, how).drop(id_col, key_col)
