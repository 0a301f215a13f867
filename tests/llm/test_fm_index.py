import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fitmill.llm.common.words import Words
from fitmill.llm.fm.index import FmIndex
from fitmill.llm.fm.matching import MatchingIndex
from fitmill.llm.fm.suffixes import Suffixes
from fitmill.llm.fm.wavelet import WaveletTree
from tests.llm.brute_force import runs

shards = st.lists(
    st.lists(st.sampled_from("aaabbc"), max_size=45).map(" ".join),
    min_size=1,
    max_size=6,
)
thorough_settings = settings(deadline=None, database=None, max_examples=150)


def to_id_lists(words):
    return [
        words.ids[start:end].tolist()
        for start, end in zip(words.offsets, words.offsets[1:])
    ]


@thorough_settings
@given(st.lists(st.integers(0, 11), min_size=1, max_size=200), st.integers(0, 12))
def test_wavelet_tree_rank_access_and_range_minimum(symbols, query_symbol):
    tree = WaveletTree(np.array(symbols), 13)
    size = len(symbols)
    ranks = tree.rank(np.full(size + 1, query_symbol), np.arange(size + 1))
    assert ranks.tolist() == [
        symbols[:end].count(query_symbol) for end in range(size + 1)
    ]
    decoded, symbol_ranks = tree.symbols_and_ranks(np.arange(size))
    assert decoded.tolist() == symbols and symbol_ranks.tolist() == [
        symbols[:i].count(symbols[i]) for i in range(size)
    ]
    bounds = np.array(
        [range(size), [min(start + 1 + query_symbol, size) for start in range(size)]]
    )
    assert tree.minimum(bounds).tolist() == [
        min(symbols[start:end]) for start, end in bounds.T
    ]


@thorough_settings
@given(
    shards, st.lists(st.lists(st.integers(0, 3), min_size=1, max_size=4), max_size=5)
)
def test_search_and_locate_find_all_matches_within_document_boundaries(texts, phrases):
    words = Words(pa.array(texts))
    index = FmIndex(Suffixes(words))
    ids = np.array(
        [
            word if word < len(words.vocabulary) else -1
            for phrase in phrases
            for word in phrase
        ],
        int,
    )
    lengths = np.array([len(phrase) for phrase in phrases], int)
    matches = index.locate(index.search(ids, np.cumsum(lengths) - lengths, lengths))
    assert sorted(zip(*matches)) == [
        (phrase_index, offset + start)
        for phrase_index, phrase in enumerate(phrases)
        for offset, word_ids in zip(words.offsets, to_id_lists(words))
        for start, ngram in enumerate(runs(word_ids, len(phrase)))
        if list(ngram) == phrase
    ]


@thorough_settings
@given(shards, st.lists(st.integers(-2, 2), min_size=6, max_size=6), st.booleans())
def test_matching_statistics_return_longest_matches_in_earlier_documents(
    texts, doc_ids, reverse
):
    words, doc_ids = Words(pa.array(texts)), doc_ids[: len(texts)]
    indexed_docs = to_id_lists(words)
    queries = [word_ids[::-1] for word_ids in indexed_docs] if reverse else indexed_docs
    expected = []
    for query, doc_id in zip(queries, doc_ids):
        earlier_text = "|".join(
            "".join(map(str, other))
            for other, other_id in zip(indexed_docs, doc_ids)
            if other_id < doc_id
        )
        for suffix in ("".join(map(str, query[start:])) for start in range(len(query))):
            expected.append(
                max(
                    length
                    for length in range(len(suffix) + 1)
                    if suffix[:length] in earlier_text
                )
            )
    index = MatchingIndex(words, np.array(doc_ids))
    query_ids = np.array([word for query in queries for word in query], int)
    assert (
        index.matching_statistics(query_ids, words.counts, np.array(doc_ids)).tolist()
        == expected
    )
