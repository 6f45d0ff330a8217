import numpy as np
import pytest
import xxhash

from candlehouse.llm import vantage
from candlehouse.llm.queries import near_duplicates
from candlehouse.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_edges,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def fingerprint_by_definition(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def find_component_roots(num_nodes, edges):
    parents = list(range(num_nodes))

    def find_root(node):
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parents[max_root] = min_root
    return [find_root(node) for node in range(num_nodes)]


def brute_force_groups(fingerprints, max_distance=3):
    fingerprints = np.array(fingerprints, np.uint64)
    return find_component_roots(
        len(fingerprints),
        np.argwhere(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
        ).tolist(),
    )


def make_clustered_fingerprints():
    """Generate random fingerprints, near-duplicate chains, and a cluster too dense for any vantage point to split."""
    rng = np.random.default_rng(1)
    fingerprints = rng.integers(2**64, size=1500, dtype=np.uint64).tolist()
    for _ in range(1200):
        bits_to_flip = rng.choice(64, rng.integers(1, 6), replace=False).tolist()
        fingerprints.append(
            fingerprints[rng.integers(len(fingerprints))]
            ^ sum(1 << bit for bit in bits_to_flip)
        )
    fingerprints += [
        fingerprints[0] ^ 1 << even_bit ^ 1 << odd_bit
        for even_bit in range(0, 64, 2)
        for odd_bit in range(1, 40, 2)
    ]
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.mark.parametrize("distance", [0, 3, 5])
def test_vp_tree_components_match_brute_force(distance):
    fingerprints = make_clustered_fingerprints()
    roots = vantage.find_connected_components(
        fingerprints, [vantage.Metric(vantage.ALL_BITS, distance)], distance
    )
    assert roots.tolist() == brute_force_groups(fingerprints, distance)


def test_vp_tree_with_half_mask_prunes_most_pairs():
    fingerprints = np.random.default_rng(0).integers(
        2**64, size=20_000, dtype=np.uint64
    )
    tree = vantage.fit_tree(
        fingerprints, [vantage.Metric(vantage.HALF_MASKS[0], 1)], 200, 10_000
    )
    assert (
        sum(len(members) ** 2 for _, members in vantage.route(tree, fingerprints))
        < 0.03 * len(fingerprints) ** 2
    )


@pytest.mark.parametrize("task_size", [10_000, 1])
def test_small_overlapping_shards_preserve_connected_components(spark, task_size):
    fingerprints = make_clustered_fingerprints()
    index_by_fingerprint = {
        fingerprint: i
        for i, fingerprint in enumerate(fingerprints.view(np.int64).tolist())
    }
    edges_df = find_near_duplicate_edges(
        table(
            spark,
            [(fingerprint,) for fingerprint in index_by_fingerprint],
            "fingerprint long",
        ),
        shard_size=64,
        task_size=task_size,
    )
    edges = [
        (index_by_fingerprint[row.a], index_by_fingerprint[row.b])
        for row in edges_df.collect()
    ]
    assert find_component_roots(len(fingerprints), edges) == brute_force_groups(
        fingerprints
    )


def test_fingerprints_match_reference_on_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one  TWO",
        "É a b\x0bc\x1cd e",
        "x y z " * 3,
        generate_text(1, 70_000),
        "a b c d",
    ]
    rows = collect_by_id(
        near_duplicate_groups(with_conflicting_columns(documents(spark, texts)))
    )
    assert [rows[doc_id].fingerprint % 2**64 for doc_id in range(len(texts))] == list(
        map(fingerprint_by_definition, texts)
    )
    assert [rows[doc_id].component_id for doc_id in range(4)] == [0, 0, 0, 3]


def test_keeps_one_document_per_group_with_null_and_duplicate_ids(spark):
    long_text = generate_text(1, 3000)
    short_text = generate_text(2, 100)
    texts = [
        long_text,
        long_text + " tail",
        long_text,
        short_text,
        short_text,
        generate_text(3, 50),
        None,
        "",
        generate_text(4, 50),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [7, 3, None, 5, 5, None, 8, 9, 7])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (3, long_text + " tail"),
        (5, short_text),
        (None, generate_text(3, 50)),
        (8, None),
        (7, generate_text(4, 50)),
    ]
    assert sorted(
        ((row.doc_id, row.text) for row in deduplicated_df.collect()), key=repr
    ) == sorted(expected, key=repr)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_corpus(spark, data_root):
    docs = sorted(
        spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet")).collect()
    )
    fingerprints = [fingerprint_by_definition(doc.text) for doc in docs]
    expected = [
        (doc.doc_id, f"{fingerprint:016x}", docs[root].doc_id)
        for doc, fingerprint, root in zip(
            docs, fingerprints, brute_force_groups(fingerprints)
        )
    ]
    assert (
        sorted(map(tuple, near_duplicates(spark, str(data_root / "sf0.001")).collect()))
        == expected
    )
