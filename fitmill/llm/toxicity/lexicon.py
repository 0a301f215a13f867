"""Lexicons of terms that predict toxicity, and term mining from documents with hard or soft labels.

A term is either a whole word or a stem: a word prefix followed by ``*``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.llm.common.arrays import count_pairs, run_starts
from fitmill.llm.common.tasks import Columns, map_slices
from fitmill.llm.common.words import ALPHANUMERIC, Words, hash_word_spans
from fitmill.runtime import materialize

STEM_LENGTHS = range(3, 8)
MAX_TERMS = 2_000
# A mined term needs this fraction of its usage in toxic documents, and a p-value below exp(-MIN_EVIDENCE).
MIN_PRECISION = 0.75
MIN_EVIDENCE = 8.0
# Each distinct word matching a term is one occurrence. Cap them per document so no single document dominates.
MAX_TERM_OCCURRENCES = 3
MIN_TOXIC_DOCUMENTS = 2.5
# A stem is pruned if a longer term accounts for this fraction of its toxic occurrences.
EXPLAINED_SHARE = 0.9
# Added to a text's word count, so that one match in a very short text does not produce a high density.
DENSITY_SMOOTHING_WORDS = 50

# Two texts that share 80% of their shingles share a signature with 97% probability; at 5% it is under 0.1%.
_SHINGLE_WORDS = 5
_N_SIGNATURES = 5
_HASHES_PER_SIGNATURE = 3
_NON_ASCII_PUNCTUATION = "«»‹›„“”‚‘’¡¿…–—"


class WordCounts:
    """Case-insensitive word counts for a batch of texts, stored as sparse ``(text, word, count)`` entries.

    ``terms`` holds one pair for whole words and one per stem length: the terms, and each word's index into them.
    A word that is shorter than the stem length maps to a null term.
    """

    def __init__(self, texts: pa.Array):
        words = Words(texts, ALPHANUMERIC, lower=True)
        vocabulary = pc.utf8_lower(words.vocabulary.cast(pa.large_string()))
        self.n_words = words.counts
        self.texts, self.words, self.counts = count_pairs(words.text_numbers, words.ids)
        self.terms = list(_iter_terms(pc.utf8_trim(vocabulary, _NON_ASCII_PUNCTUATION)))

    def density(
        self, hits: np.ndarray, texts: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Normalize hit counts by the smoothed word counts of their texts."""
        return hits / (self.n_words[texts] + DENSITY_SMOOTHING_WORDS)


@dataclass(frozen=True)
class LexiconMatches:
    """Per-text lexicon match statistics: total matching words, distinct matching words and match density."""

    total: np.ndarray
    distinct: np.ndarray
    density: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """A list of terms, with the most predictive first."""

    terms: Sequence[str]

    def first_terms(self, counts: WordCounts) -> np.ndarray:
        """Return the index of the first matching term for each entry in ``counts``, or ``len(self.terms)`` if none."""
        lexicon_terms = pa.array(self.terms, pa.large_string())
        no_match = len(self.terms)
        indices = (
            pc.index_in(terms, lexicon_terms)
            .fill_null(no_match)
            .to_numpy()[word_to_term]
            for terms, word_to_term in counts.terms
        )
        return np.minimum.reduce(list(indices))[counts.words]

    def hits(self, counts: WordCounts) -> LexiconMatches:
        """Count the words in each text that match any term."""
        matched = np.flatnonzero(self.first_terms(counts) < len(self.terms))
        total = np.bincount(
            counts.texts[matched], counts.counts[matched], len(counts.n_words)
        )
        return LexiconMatches(
            total,
            np.bincount(counts.texts[matched], minlength=len(total)),
            counts.density(total),
        )


def mine_lexicon(sample: DataFrame) -> Lexicon:
    """Mine the terms associated with ``label``, a document's toxicity probability. Counting runs on the executors."""
    prior = sample.agg(F.avg("label")).first()[0]
    if prior is None or not 0 < prior < 1:
        return Lexicon(())
    schema = "term string, toxic_docs double, sightings double, toxic_sightings double, use double, toxic_use double"
    counts = map_slices(
        sample.select("text", F.col("label").cast("double")), _count_terms, schema
    )
    totals = (
        counts.groupBy("term")
        .sum()
        .toDF(*counts.columns)
        .filter(F.col("toxic_docs") >= MIN_TOXIC_DOCUMENTS)
    )
    toxic_rate = F.col("toxic_sightings") / F.col("sightings")
    evidence = F.col("sightings") * (
        _log_likelihood_ratio_term(toxic_rate, prior)
        + _log_likelihood_ratio_term(1 - toxic_rate, 1 - prior)
    )
    is_predictive = (
        (toxic_rate > prior)
        & (F.col("toxic_use") >= MIN_PRECISION * F.col("use"))
        & (evidence >= MIN_EVIDENCE)
    )
    top_terms = (
        totals.filter(is_predictive)
        .orderBy(F.round(evidence, 6).desc(), "term")
        .limit(MAX_TERMS)
    )
    return Lexicon(
        prune_redundant_stems(
            {row.term: row.toxic_sightings for row in top_terms.collect()}
        )
    )


def prune_redundant_stems(toxic_counts: Mapping[str, float]) -> tuple[str, ...]:
    """Drop the stems whose toxic occurrences are explained by a longer term, preserving term order.

    If ``mor*`` only looks toxic because of "moron", keeping it would wrongly flag "more" and "morning".
    """
    redundant = set()
    for term, count in toxic_counts.items():
        stems = {f"{term.removesuffix('*')[:length]}*" for length in STEM_LENGTHS} - {
            term
        }
        redundant.update(
            stem
            for stem in stems
            if count >= EXPLAINED_SHARE * toxic_counts.get(stem, 0)
        )
    return tuple(term for term in toxic_counts if term not in redundant)


def drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Deduplicate a bounded sample with MinHash LSH, keeping about one document per group of near-duplicates.

    Otherwise every word of a heavily duplicated toxic document would look toxic. Each signature combines several
    MinHash values, so that documents which only share a line, such as a license, are kept with their labels.
    """
    signatures = map_slices(
        sample.select("doc_id", "text"),
        _compute_minhash_signatures,
        "doc_id bigint, signature bigint",
    )
    signatures = materialize(signatures, "signatures")
    min_ids = signatures.groupBy("signature").agg(F.min("doc_id").alias("first"))
    duplicate_ids = (
        signatures.join(F.broadcast(min_ids), "signature")
        .filter("doc_id > first")
        .select("doc_id")
    )
    return sample.join(
        F.broadcast(materialize(duplicate_ids, "copies")), "doc_id", "left_anti"
    )


def _iter_terms(vocabulary: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    whole_words = vocabulary.dictionary_encode()
    yield whole_words.dictionary, whole_words.indices.to_numpy()
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(vocabulary, 0, length).dictionary_encode()
        is_complete = pc.equal(pc.utf8_length(stems.dictionary), length)
        yield pc.if_else(
            is_complete, pc.utf8_rpad(stems.dictionary, length + 1, "*"), None
        ), stems.indices.to_numpy()


def _log_likelihood_ratio_term(observed: Column, expected: float) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def _count_terms(docs: pa.RecordBatch) -> Columns:
    counts = WordCounts(docs["text"])
    labels = docs["label"].to_numpy()
    batches = []
    for terms, word_to_term in counts.terms:
        text_indices, term_indices, n_words = count_pairs(
            counts.texts, word_to_term[counts.words]
        )
        weights = {
            "sightings": np.minimum(n_words, MAX_TERM_OCCURRENCES),
            "use": counts.density(n_words, text_indices),
        }
        weights |= {
            f"toxic_{name}": weight * labels[text_indices]
            for name, weight in (weights | {"docs": 1}).items()
        }
        sums = {
            name: np.bincount(term_indices, weight, len(terms)).astype(float)
            for name, weight in weights.items()
        }
        batches.append(pa.record_batch({"term": terms, **sums}).drop_null())
    return pa.concat_batches(batches)


def _compute_minhash_signatures(docs: pa.RecordBatch) -> Columns:
    words = Words(docs["text"], ALPHANUMERIC, lower=True)
    starts = words.window_starts(_SHINGLE_WORDS)
    doc_offsets = np.flatnonzero(run_starts(words.text_numbers[starts]))
    hashes = hash_word_spans(words, starts, starts + _SHINGLE_WORDS, seed=0)
    # Each odd multiplier defines a different permutation of the hash values.
    bands = (
        np.random.default_rng(0).integers(
            2**63, size=(_N_SIGNATURES, _HASHES_PER_SIGNATURE)
        )
        | 1
    )
    min_hashes = [
        [np.minimum.reduceat(hashes * multiplier, doc_offsets) for multiplier in band]
        for band in bands
    ]
    return {
        "doc_id": docs["doc_id"].take(
            np.tile(words.text_numbers[starts[doc_offsets]], _N_SIGNATURES)
        ),
        "signature": np.bitwise_xor.reduce(min_hashes, axis=1).ravel(),
    }
