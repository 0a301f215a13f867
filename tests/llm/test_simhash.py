import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitmill.llm.dedup import gray_index, simhash
from fitmill.llm.dedup.components import connected_components, find_local_roots
from fitmill.llm.dedup.gray_index import GrayIndex, gray_rank
from fitmill.llm.dedup.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from fitmill.runtime import create_local_dataframe
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_final_plan,
    generate_text,
    with_conflicting_columns,
)


def make_near_duplicates(seed, n_copies):
    base_words = generate_text(seed, 300).split()
    return [
        " ".join([*base_words[:i], f"edit{i}", *base_words[i + 1 :]])
        for i in range(n_copies)
    ]


def collect_unsigned_fingerprints(df):
    return [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in df.collect()
    ]


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 1000, 2**63, 2**64 - 1], np.uint64)
    assert gray_rank(ranks ^ ranks >> np.uint64(1)).tolist() == ranks.tolist()


@pytest.mark.parametrize("max_distance", [0, 2, 5])
@pytest.mark.parametrize("size", [1, 2, 17, 400])
def test_index_finds_each_pair_within_hamming_distance_once(
    monkeypatch, size, max_distance
):
    monkeypatch.setattr(gray_index, "MAX_BRANCHES", 100)
    rng = random.Random(size)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(5))]
    fingerprints = [
        rng.choice(centres) ^ sum(1 << bit for bit in rng.sample(range(64), i % 4))
        for i in range(size)
    ]
    batches = GrayIndex(np.array(fingerprints, np.uint64)).links(max_distance)
    expected = [
        (a, b)
        for a, b in combinations(range(size), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    assert (
        sorted(tuple(sorted(pair)) for batch in batches for pair in zip(*batch))
        == expected
    )


def test_index_prunes_most_comparisons(monkeypatch):
    query_counts = []
    original_prune = GrayIndex._prune

    def spy_prune(index, level, queries, *args):
        query_counts.append(len(queries))
        return original_prune(index, level, queries, *args)

    monkeypatch.setattr(GrayIndex, "_prune", spy_prune)
    size = 30_000
    list(
        GrayIndex(np.random.default_rng(1).integers(0, 2**64, size, np.uint64)).links(2)
    )
    assert sum(query_counts) < size * (size - 1) / 2 / 10


def test_connected_components_on_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(200, 300)),
        (400, 401),
        (401, 402),
        (402, 400),
    ]
    expected = [
        (node, root)
        for root, last in ((0, 99), (200, 300), (400, 402))
        for node in range(root + 1, last + 1)
    ]
    edges_df = create_local_dataframe(
        spark,
        [(max(edge), min(edge)) for edge in edges * 2],
        "node bigint, root bigint",
    )
    assert sorted(connected_components(edges_df).collect()) == expected
    roots = find_local_roots(403, np.array_split(np.array(edges).T, 7, axis=1))
    assert [(node, root) for node, root in enumerate(roots) if node != root] == expected


def test_find_near_duplicates_matches_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "two\nwords",
        "a b c d",
        *make_near_duplicates(1, 25),
        *[generate_text(2, 50)] * 20,
        generate_text(3, 30_000),
    ]
    rows = [
        *enumerate(texts, -3),
        (None, "one"),
        (None, "no id at all"),
        (7, "same id"),
        (7, "same id"),
    ]
    result_df = find_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    assert_same_rows(
        collect_unsigned_fingerprints(result_df), brute_force.near_duplicates(rows)
    )


@pytest.mark.parametrize("max_distance", [1, 2])
def test_large_near_duplicate_group_is_split_without_losing_matches(
    spark, monkeypatch, max_distance
):
    rows = list(enumerate(make_near_duplicates(4, 200)))
    max_cell_sizes = []
    original_map_groups = simhash.map_groups

    def spy_map_groups(cells_df, key, *args):
        max_cell_sizes.append(
            cells_df.distinct().groupBy(key).count().agg(F.max("count")).first()[0] or 0
        )
        return original_map_groups(cells_df, key, *args)

    monkeypatch.setattr(simhash, "map_groups", spy_map_groups)
    result_df = find_near_duplicates(
        documents(spark, rows), SimHashConfig(max_distance=max_distance, cell_size=12)
    )
    assert_same_rows(
        collect_unsigned_fingerprints(result_df),
        brute_force.near_duplicates(rows, max_distance),
    )
    assert len(max_cell_sizes) > 1 and max(max_cell_sizes) < 5 * 12


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (5, "a b"),
        (3, "A  b"),
        (3, "A  b"),
        (None, "a b"),
        (None, "c"),
        (None, "c"),
        (3, "d"),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, (8, None), (9, " ")]))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes and deduped_df.exceptAll(docs).isEmpty()
    assert_same_rows(
        deduped_df.select("doc_id", "text").collect(),
        [(3, "A  b"), (None, "c"), (3, "d"), (8, None)],
    )


def test_identical_rows_are_deduplicated_map_side_before_shuffle(spark):
    deduped_df = drop_near_duplicates(
        documents(spark, [*[(None, "a b")] * 200, (1, "c")])
    )
    plan = get_final_plan(deduped_df).splitlines()
    (partial_limit_index,) = (
        i
        for i, line in enumerate(plan)
        if "WindowGroupLimit" in line and "Partial" in line
    )
    assert (
        "Exchange hashpartitioning" in plan[partial_limit_index - 1]
        and deduped_df.count() == 2
    )
    assert "Window" not in get_final_plan(
        drop_near_duplicates(documents(spark, [(None, "a b"), (1, "a b")]))
    )


def test_handles_empty_table_and_rejects_invalid_config(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="room in a cell"):
        SimHashConfig(max_distance=4, cell_size=8)
