"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter

import xxhash


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def runs(tokens, n):
    return [tuple(tokens[start : start + n]) for start in range(len(tokens) - n + 1)]


def get_covered_positions(spans):
    return [
        position for span in spans for position in range(span.word_start, span.word_end)
    ]


def contamination(text, benchmark_items, window):
    """Return the positions of contaminated words and the ids of the matching benchmark items."""
    tokens = plain_words(text)
    positions = set()
    item_ids = set()
    for item_id, item_text in benchmark_items:
        n = min(window, len(plain_words(item_text)))
        item_ngrams = set(runs(plain_words(item_text), n)) if n else set()
        for start, ngram in enumerate(runs(tokens, n)):
            if ngram in item_ngrams:
                positions.update(range(start, start + n))
                item_ids.add(item_id)
    return sorted(positions), sorted(str(item_id) for item_id in item_ids - {None})


def find_duplicate_positions(rows, window):
    """For each (id, text) row, return the word positions covered by n-grams that also occur in a lower-id row."""
    min_id_by_ngram = {}
    for doc_id, text in rows:
        for ngram in runs(words(text), window) if doc_id is not None else ():
            min_id_by_ngram[ngram] = min(doc_id, min_id_by_ngram.get(ngram, doc_id))

    def find_positions(doc_id, text):
        ngrams = enumerate(runs(words(text), window)) if doc_id is not None else ()
        return sorted(
            {
                start + offset
                for start, ngram in ngrams
                if min_id_by_ngram[ngram] < doc_id
                for offset in range(window)
            }
        )

    return [find_positions(*row) for row in rows]


def fingerprint(text, shingle_words=3):
    tokens = words(lower_ascii(text))
    shingles = runs(tokens, min(shingle_words, len(tokens))) if tokens else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(fingerprints, max_distance):
    clusters = []
    for simhash in set(fingerprints):
        adjacent = [
            cluster
            for cluster in clusters
            if any((simhash ^ other).bit_count() <= max_distance for other in cluster)
        ]
        clusters = [cluster for cluster in clusters if cluster not in adjacent] + [
            {simhash}.union(*adjacent)
        ]
    return clusters


def near_duplicates(rows, max_distance=2):
    """Return (id, fingerprint, minimum id in the near-duplicate cluster) for each row."""
    hashed_rows = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    min_id_by_simhash = {}
    for cluster in find_connected_components(
        [simhash for _, simhash in hashed_rows], max_distance
    ):
        ids = [
            doc_id
            for doc_id, simhash in hashed_rows
            if simhash in cluster and doc_id is not None
        ]
        min_id_by_simhash |= dict.fromkeys(cluster, min(ids, default=None))
    return [
        (doc_id, simhash, min_id_by_simhash[simhash]) for doc_id, simhash in hashed_rows
    ]


def compute_quality_counts(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigram_counts = Counter(runs(tokens, 3))
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(runs(tokens, 3))
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )
