import random
from itertools import combinations

import numpy as np
import pytest

from pitlens.llm import columns, jobs, jobs_sql, near_dedup, superminhash
from pitlens.llm.arrays import Lists, counts_to_offsets, mix64, splitmix64
from pitlens.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from pitlens.llm.union_find import EDGE_SCHEMA, find_roots, merge_roots
from pitlens.session import defaults_applied
from tests.llm.texts import query_corpus, replace_words, generate_text
from tests.support.compare import assert_same_rows, collect_records, values


def compute_component_labels(
    docs, config: SimilarityConfig = SimilarityConfig()
) -> list[int]:
    rows = values(group_near_duplicates(docs, config), "doc_id", "component_id")
    return [component for _, component in rows]


def compute_expected_labels(texts: list[str]) -> list[int]:
    shingles = [
        set(zip(*(text.split()[shift:] for shift in range(5)))) for text in texts
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b]):
            low, high = sorted([labels[a], labels[b]])
            labels = [low if label == high else label for label in labels]
    return labels


def test_early_stopping_matches_full_permutation_signatures(monkeypatch):
    monkeypatch.setattr(superminhash, "_ELEMENTS_AT_ONCE", 37)
    size = 16
    sets = Lists(splitmix64(np.arange(304)), counts_to_offsets([1, 0, 3, 300]))
    expected = np.full((4, size), size << 32, np.uint64)
    for set_index, element in zip(sets.owners, sets.values):
        permutation = list(range(size))
        for rank, random_bits in enumerate(
            mix64(element + splitmix64(np.arange(size))).tolist()
        ):
            swap_index = rank + ((random_bits >> 32) * (size - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            cell = set_index, permutation[rank]
            expected[cell] = min(expected[cell], rank << 32 | random_bits % 2**32)
    assert np.array_equal(superminhash.compute_signatures(sets, size), expected)


def test_signatures_estimate_similarity_with_less_variance_than_minhash():
    starts = np.arange(2000)[:, None] * 80 + [0, 20]
    elements = splitmix64((starts[:, :, None] + np.arange(60)).ravel())
    signatures = superminhash.compute_signatures(
        Lists(elements, np.arange(4001) * 60), 128
    )
    estimates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 128


def test_union_find_merges_chain_and_star_graphs_across_tasks(spark):
    ids = random.Random(3).sample(range(-500, 500), 300)
    chain, star = ids[:100], ids[100:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        (star[1], star[0]),
    ]
    roots_df = find_roots(spark.createDataFrame(edges, EDGE_SCHEMA), links_per_task=35)
    expected = [
        (node, min(group)) for group in (chain, star) for node in sorted(group)[1:]
    ]
    assert values(roots_df, "node", "parent") == sorted(expected)

    bridge_edge_df = spark.createDataFrame([(min(chain), min(star))], EDGE_SCHEMA)
    assert values(merge_roots(roots_df, bridge_edge_df), "*") == [
        (node, min(ids)) for node in sorted(ids)[1:]
    ]


def test_near_duplicate_groups_match_sql_reference(spark, small_corpus):
    expected = query_corpus(small_corpus, jobs_sql.NEAR_DUPLICATE_GROUPS_SQL)
    assert_same_rows(
        collect_records(jobs.near_duplicate_groups(spark, small_corpus)), expected
    )


def test_grouping_handles_threshold_boundary_and_short_or_blank_texts(docs_of):
    long_text = generate_text(120_000, "long")
    cases = [
        (generate_text(104, "a"), 100, 0),
        (generate_text(79, "a").upper(), 75, 0),
        (generate_text(104, "b"), 100, 2),
        (generate_text(78, "b"), 74, 3),
        ("One\ttwo ", 1, 4),
        ("one two", 1, 4),
        ("two one", 1, 6),
        ("É", 1, 7),
        ("é", 1, 8),
        *((text, 0, 9 + i) for i, text in enumerate([None, None, "", " \n"])),
        (long_text, 119_996, 13),
        (replace_words(long_text, range(0, 120_000, 50), 0), 119_996, 13),
    ]
    groups_df = group_near_duplicates(docs_of([text for text, _, _ in cases]))
    expected = [(n, size, root, n == root) for n, (_, size, root) in enumerate(cases)]
    assert values(groups_df, "*") == expected


def test_large_clusters_near_threshold_match_brute_force(
    docs_of, as_if_large, monkeypatch
):
    monkeypatch.setattr(columns, "MAX_BROADCAST_IDS", 0)
    rng = random.Random(8)
    base = generate_text(160, "base")
    edit_chain = [generate_text(100, "chain")]
    for step in range(40):
        edit_chain.append(
            replace_words(edit_chain[-1], rng.sample(range(100), 2), step)
        )
    texts = [
        replace_words(base, rng.sample(range(160), rng.choice([2, 3, 3, 4, 5])), n)
        for n in range(90)
    ]
    texts += [
        f"{generate_text(70, 'boilerplate')} {generate_text(rng.randint(8, 40), n)}"
        for n in range(70)
    ]
    texts += edit_chain + [generate_text(50, "copied")] * 30
    rng.shuffle(texts)
    expected = compute_expected_labels(texts)
    assert 30 < len(set(expected)) < 150
    assert (
        compute_component_labels(docs_of(texts), SimilarityConfig(block_docs=16))
        == expected
    )


def test_verification_cost_is_linear_for_large_group_and_common_passage(
    docs_of, monkeypatch
):
    candidate_counts = []
    original_verify = near_dedup._verified_links

    def spy_verify(batches, *args):
        candidate_counts.append(batches.distinct().count())
        return original_verify(batches, *args)

    monkeypatch.setattr(near_dedup, "_verified_links", spy_verify)
    base = generate_text(200, "base")
    passage = generate_text(90, "passage")
    texts = [replace_words(base, [n % 200], n) for n in range(1500)]
    texts += [f"{passage} {generate_text(50, n)}" for n in range(1500)]
    assert compute_component_labels(docs_of(texts)) == [0] * 1500 + list(
        range(1500, 3000)
    )
    assert sum(candidate_counts) < 2 * len(texts)


def test_common_shingles_are_not_shuffled_per_document(spark, docs_of, monkeypatch):
    passages = [generate_text(100, f"passage {n}") for n in range(10)]
    n_docs = 500
    docs = docs_of(
        [f"{passages[n % 10]} {generate_text(18, n)}" for n in range(n_docs)]
    )
    shuffle_row_counts = []
    original_map_in_arrow = type(docs).mapInArrow
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

    def spy_map_in_arrow(df, *args):
        mapped_df = original_map_in_arrow(df, *args)
        if "shingle" in mapped_df.columns:
            with defaults_applied(spark, no_coalesce_conf):
                shuffle_row_counts.append(mapped_df.count())
        return mapped_df

    monkeypatch.setattr(type(docs), "mapInArrow", spy_map_in_arrow)
    assert compute_component_labels(docs, SimilarityConfig(block_docs=24)) == list(
        range(n_docs)
    )
    n_distinct_shingles = 96 * len(passages) + 18 * n_docs
    assert (
        0.9 * n_distinct_shingles < sum(shuffle_row_counts) < 1.6 * n_distinct_shingles
    )


def test_keeps_one_row_per_group_and_preserves_columns(docs_of):
    a = generate_text(60, "a")
    b = generate_text(60, "b")
    conflicting_columns = dict.fromkeys(
        ["kept", "count", "bucket", "spare_0"], ["mine"] * 8
    )
    docs = docs_of(
        [a, a, a, a, b, None, a, a],
        ids=[5, 2, 2, 5, 6, 7, None, None],
        **conflicting_columns,
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert values(deduplicated_df, "doc_id", "kept") == [
        (n, "mine") for n in (2, 6, 7, None, None)
    ]
    assert drop_near_duplicates(docs_of([])).isEmpty()
