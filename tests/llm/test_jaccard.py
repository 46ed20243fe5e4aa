import random
from itertools import combinations

import pytest

from fleetgauge.llm import counting, jaccard
from fleetgauge.llm.components import connected_components
from fleetgauge.partitioning import salting
from fleetgauge.runtime import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    split_ascii_words,
    documents,
    replace_random_words,
    sort_rows,
    generate_text,
)
from tests.support import collect_sorted_rows


def find_connected_components(num_nodes, edges):
    """Return each node's connected component as a set of nodes."""
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return components


def brute_force_clusters(rows, shingle_size=5, threshold_percent=75):
    tokenized_texts = [split_ascii_words(text, lower=True) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
        for words in tokenized_texts
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(x & y))
        and 100 * overlap >= threshold_percent * (len(x) + len(y) - overlap)
    ]
    doc_ids = [doc_id for doc_id, _ in rows]
    return sort_rows(
        [
            (
                doc_id,
                len(shingles),
                min({doc_ids[n] for n in component} - {None}, default=None),
                len(component),
            )
            for doc_id, shingles, component in zip(
                doc_ids, shingle_sets, find_connected_components(len(rows), edges)
            )
        ]
    )


def few_letters(num_rows, seed):
    rng = random.Random(seed)
    word_lists = (
        rng.choices("abcdefghijklmnop", k=rng.randint(1, 14)) for _ in range(num_rows)
    )
    return list(enumerate(map(" ".join, word_lists)))


def test_near_duplicate_clusters_match_brute_force(spark, like_a_cluster, monkeypatch):
    monkeypatch.setattr(counting, "CHUNK_BYTES", 30_000)
    monkeypatch.setattr(counting, "BUCKET_WORDS", 10_000)
    monkeypatch.setattr(salting, "HOT_KEY_ROWS", 10)
    rng = random.Random(0)
    passage = generate_text(60, "passage")
    texts = [generate_text(120, seed) for seed in range(4)]
    for edit_seed in range(250):
        texts.append(
            replace_random_words(rng.choice(texts), rng.randrange(6), edit_seed)
        )
    texts += [f"{passage} {generate_text(n % 30, n)}" for n in range(90)]
    texts += [texts[0].upper().replace(" ", "\n\t")] * 100 + [
        "one",
        "É",
        "é",
        "a b c d",
        "a b c d",
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    clusters_df = jaccard.near_duplicate_groups(documents(spark, rows))
    assert collect_sorted_rows(
        clusters_df, *clusters_df.columns[:4]
    ) == brute_force_clusters(rows)


@pytest.mark.parametrize("width, percent", [(1, 75), (2, 30)])
def test_dense_overlaps_match_brute_force(spark, width, percent):
    rows = few_letters(300, percent)
    expected = brute_force_clusters(rows, width, percent)
    assert 20 < len({row[2] for row in expected}) < 280
    clusters_df = jaccard.near_duplicate_groups(documents(spark, rows), width, percent)
    assert collect_sorted_rows(clusters_df, *clusters_df.columns[:4]) == expected


def test_similarity_join_finds_all_pairs(spark):
    rows = few_letters(300, 0) + [(300, None), (301, None)]
    pairs_df, members_df = jaccard.find_similar_pairs(
        documents(spark, rows), shingle_words=1
    )
    set_id_by_doc = dict(members_df.collect())
    word_sets = [set(split_ascii_words(text)) for _, text in rows]
    expected = {
        (
            *sorted([set_id_by_doc[a], set_id_by_doc[b]]),
            len(x & y),
            len(x & y) / len(x | y),
        )
        for (a, x), (b, y) in combinations(enumerate(word_sets), 2)
        if x != y and 4 * len(x & y) >= 3 * len(x | y)
    }
    assert len(set(set_id_by_doc.values())) == len(set(map(frozenset, word_sets))) + 1
    assert sorted(
        (*sorted(pair[:2]), *pair[2:]) for pair in pairs_df.collect()
    ) == sorted(expected)


def test_deduplication_keeps_one_row_per_cluster(spark):
    words = generate_text(200, 1).split()
    unique_rows = [
        (1, " ".join(words[:44])),
        (3, " ".join(words[100:145])),
        (4, " ".join(words[100:134])),
    ]
    row_at_threshold = (2, " ".join(words[:34]))
    duplicate_rows = [
        row_at_threshold,
        (None, unique_rows[0][1]),
        (3, unique_rows[0][1]),
    ]
    deduplicated_df = jaccard.drop_near_duplicates(
        documents(spark, [*unique_rows, *duplicate_rows, *EDGE_CASE_ROWS])
    )
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        documents(spark, [*unique_rows, *set(EDGE_CASE_ROWS)])
    )


@pytest.fixture
def verified(monkeypatch):
    """Record the number of candidate pairs verified by each call to ``jaccard._links``."""
    pair_counts, original_links = [], jaccard._links

    def links_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_links(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_links", links_spy)
    return pair_counts


def test_large_cluster_avoids_all_pairs_comparison(spark, verified):
    rows = [
        (n, replace_random_words(generate_text(150, "base"), n % 3, n))
        for n in range(3_000)
    ]
    clusters_df = jaccard.near_duplicate_groups(documents(spark, rows))
    assert collect_sorted_rows(
        clusters_df.select("component_id", "component_size").distinct()
    ) == [(0, 3_000)]
    assert sum(verified) < 2 * len(rows)


def test_cluster_with_dissimilar_members_avoids_all_pairs_comparison(spark, verified):
    rows = [
        (n, replace_random_words(generate_text(150, "base"), 1 + n % 7, n))
        for n in range(700)
    ]
    clusters_df = jaccard.near_duplicate_groups(documents(spark, rows))
    assert collect_sorted_rows(
        clusters_df, *clusters_df.columns[:4]
    ) == brute_force_clusters(rows)
    assert sum(verified) < 5 * len(rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "")]])
def test_handles_input_without_words(spark, rows):
    clusters_df = jaccard.near_duplicate_groups(documents(spark, rows))
    assert collect_sorted_rows(
        clusters_df, *clusters_df.columns[:4]
    ) == brute_force_clusters(rows)


def test_connected_components_on_graph_exceeding_single_task_limit(spark, monkeypatch):
    monkeypatch.setattr(salting, "HOT_KEY_ROWS", 20)
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(200)] + [(300, n) for n in range(301, 400)]
    edges += [(rng.randrange(400, 900), rng.randrange(400, 900)) for _ in range(220)]
    labels = dict(
        connected_components(
            create_small_dataframe(spark, edges, "a long, b long"), 100
        ).collect()
    )
    components = find_connected_components(900, edges)
    assert labels.keys() == {node for edge in edges for node in edge}
    for node, label in labels.items():
        assert label in components[node] and {
            labels[member] for member in components[node]
        } == {label}
