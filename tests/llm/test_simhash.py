"""Test SimHash clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm import queries
from farelake.llm.components import connected_components
from farelake.llm.pigeonring import Ring, hamming_components
from farelake.llm.simhash import near_duplicate_groups
from tests.llm.samples import (
    index_by_id,
    make_documents,
    generate_text,
    read_corpus_table,
    table,
    with_duplicates_and_null_ids,
)


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def expected_cluster_ids(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    clusters = {key: {key} for key in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance and clusters[
            a
        ] is not clusters[b]:
            clusters[a] |= clusters[b]
            clusters.update(dict.fromkeys(clusters[b], clusters[a]))
    return {key: min(cluster) for key, cluster in clusters.items()}


@pytest.mark.parametrize(("distance", "bits"), [(0, 18), (3, 18), (4, 18), (4, 30)])
def test_pigeonring_filter_matches_hamming_distance_threshold(distance, bits):
    ring = Ring(distance)
    keys = ring.keys(bits)
    chain_tests = ring.chain_tests()

    @settings(max_examples=300, deadline=None)
    @given(st.sets(st.integers(0, 63), max_size=distance + 2))
    def check(flipped_bits):
        diff = sum(1 << bit for bit in flipped_bits)
        starts = [start for start, mask in keys if not diff & mask]
        is_match = any(
            all(
                (diff & int(masks[s])).bit_count() <= limit
                for masks, limit in chain_tests
            )
            for s in starts
        )
        assert is_match == (len(flipped_bits) <= distance)

    check()


def test_skewed_buckets_produce_correct_components(spark, folder):
    rng = random.Random(0)
    center = rng.getrandbits(63)
    neighbors = {
        center ^ sum(1 << bit for bit in rng.sample(range(40), rng.randint(3, 6)))
        for _ in range(350)
    }
    values = neighbors | {rng.getrandbits(63) for _ in range(100)}
    fingerprints_df = table(
        spark, "fingerprint bigint", [(value,) for value in values]
    ).select("fingerprint")
    components = dict(
        hamming_components(fingerprints_df, 4, folder, block_rows=4).collect()
    )
    actual = {
        value: min(other for other in values if components[other] == components[value])
        for value in values
    }
    assert actual == expected_cluster_ids({value: value for value in values})


def test_path_spanning_partitions_forms_one_component(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    edges_df = session.range(60).filter("id != 50").selectExpr("id AS a", "id + 1 AS b")
    sizes_df = connected_components(edges_df, folder).groupBy("component").count()
    assert sorted(size for _, size in sizes_df.collect()) == [10, 51]


def test_edge_case_documents(spark):
    long_text = generate_text(1, 70_000)
    texts = [
        long_text,
        long_text.upper() + " more",
        None,
        "",
        " \t\x0b",
        "One two",
        "one\ntwo",
    ]
    texts += ["Ä b c d", "ä b c d", "a\xa0b c d e"]
    result = index_by_id(
        near_duplicate_groups(
            with_duplicates_and_null_ids(make_documents(spark, texts))
        )
    )
    assert [result[key]["fingerprint"] % 2**64 for key in sorted(result)] == list(
        map(plain_fingerprint, texts)
    )
    assert [result[key]["component_id"] for key in sorted(result)] == [
        0,
        0,
        2,
        2,
        2,
        5,
        5,
        7,
        8,
        9,
    ]


def test_corpus_clusters_match_brute_force(spark, corpus):
    fingerprints = {
        doc["doc_id"]: plain_fingerprint(doc["text"])
        for doc in read_corpus_table(corpus, "documents")
    }
    expected = [
        (key, f"{fingerprints[key]:016x}", cluster_id)
        for key, cluster_id in expected_cluster_ids(fingerprints).items()
    ]
    assert sorted(
        map(tuple, queries.near_duplicates(spark, str(corpus)).collect())
    ) == sorted(expected)
