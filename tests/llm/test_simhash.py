import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from docloom.llm import jobs, simhash
from docloom.operators.components import find_component_roots
from docloom.sources.tables import create_small_df
from tests.llm.corpus import collect_row_counts


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(fingerprints, max_distance: int) -> dict[int, frozenset]:
    groups = []
    for fingerprint in set(fingerprints):
        neighbors = [
            g
            for g in groups
            if any(
                ((fingerprint ^ other) % 2**64).bit_count() <= max_distance
                for other in g
            )
        ]
        groups = [group for group in groups if group not in neighbors] + [
            frozenset([fingerprint]).union(*neighbors)
        ]
    return {fingerprint: group for group in groups for fingerprint in group}


def test_groups_match_all_pairs_reference(spark, corpus_dir, docs):
    doc_fingerprints = [
        (row.doc_id, reference_simhash(row.text)) for row in docs.collect()
    ]
    groups = reference_groups([fingerprint for _, fingerprint in doc_fingerprints], 2)
    rows_by_id_desc = sorted(
        (row for row in doc_fingerprints if row[0] is not None), reverse=True
    )
    min_doc_ids = {
        groups[fingerprint]: doc_id for doc_id, fingerprint in rows_by_id_desc
    }
    expected = Counter(
        (doc_id, f"{fingerprint:016x}", min_doc_ids.get(groups[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    )
    assert collect_row_counts(jobs.near_duplicate_report(spark, corpus_dir)) == expected


@pytest.mark.parametrize("distance, segment_bits", [(2, 2), (1, 4), (3, 8), (0, 32)])
def test_grid_blocking_preserves_connected_components(spark, distance, segment_bits):
    rng, fingerprints = random.Random(distance), []
    for fingerprint in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]:
        for _ in range(8):
            fingerprints.append(fingerprint - (fingerprint >> 63 << 64))
            start = rng.randrange(64)
            fingerprint ^= sum(
                {
                    1 << (start + rng.choice([0, 1, 2, 31])) % 64
                    for _ in range(rng.randint(1, 5))
                }
            )
    fingerprints_df = create_small_df(
        spark, [[fp] for fp in fingerprints], "fingerprint bigint"
    )
    roots_df = find_component_roots(
        simhash.find_near_duplicate_edges(fingerprints_df, distance, segment_bits)
    )
    groups = reference_groups(fingerprints, distance)
    assert dict(roots_df.collect()) == {
        fp: min(group) for fp, group in groups.items() if fp != min(group)
    }


def test_dense_cluster_produces_far_fewer_edges_than_pairs(spark):
    cluster = {1 << i | 1 << j for i in range(60) for j in range(60)}
    pair_count = sum(
        (left ^ right).bit_count() <= 2
        for left in cluster
        for right in cluster
        if left < right
    )
    edges_df = simhash.find_near_duplicate_edges(
        create_small_df(spark, [[fp] for fp in cluster], "fingerprint bigint")
    )
    assert len(cluster) - 1 <= edges_df.count() < pair_count / 10


def test_long_chain_forms_one_component(spark):
    nodes = random.Random(3).sample(range(1000), 60)
    edges_df = create_small_df(
        spark,
        [sorted(pair) for pair in zip(nodes, nodes[1:])],
        "low bigint, high bigint",
    )
    assert dict(find_component_roots(edges_df).collect()) == dict.fromkeys(
        sorted(nodes)[1:], min(nodes)
    )


def test_deduplication_keeps_only_lowest_doc_id_per_group(odd_docs):
    rows = sorted(
        odd_docs.collect(),
        key=lambda row: (row.doc_id is None, row.doc_id or 0),
        reverse=True,
    )
    groups = reference_groups([reference_simhash(row.text) for row in rows], 2)
    min_doc_ids = {groups[reference_simhash(row.text)]: row.doc_id for row in rows}
    deduped_rows = simhash.drop_near_duplicates(odd_docs).collect()
    assert Counter(
        (groups[reference_simhash(row.text)], row.doc_id) for row in deduped_rows
    ) == Counter(min_doc_ids.items())
