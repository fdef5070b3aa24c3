import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm import corpus
from tickloom.llm import frames, queries, simhash
from tickloom.operators import components
from tickloom.sources.scratch import ScratchDir


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_near_duplicates(rows):
    fingerprints = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text in corpus.drop_null_ids(rows)
    ]
    labels = reference_connected_components(
        dict(fingerprints),
        [
            (a, b)
            for a, x in fingerprints
            for b, y in fingerprints
            if (x ^ y).bit_count() <= 2
        ],
    )
    return [(doc_id, value, labels[doc_id]) for doc_id, value in fingerprints]


def test_edge_case_rows_and_near_duplicates_match_brute_force(spark):
    base_text = corpus.generate_text(9, 900)
    rows = corpus.awkward() + [
        (
            100 + n,
            f"{base_text.upper() if n % 2 else base_text} {corpus.generate_text(n, n)}",
        )
        for n in range(30)
    ]
    result = simhash.find_near_duplicates(corpus.documents(spark, rows)).collect()
    assert sorted(
        (doc_id, value % 2**64, group) for doc_id, value, group in result
    ) == sorted(brute_force_near_duplicates(rows))


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicates(corpus.documents(spark, [])).collect() == []


@pytest.mark.parametrize("codes", [simhash.COARSE, simhash.FINE])
def test_fingerprint_probes_exactly_the_anchors_of_its_neighbours(codes):
    index_code, probe_code = (
        simhash.CoveringCode(codes, distance) for distance in (0, 2)
    )
    flip_masks = np.array(
        [0, *(1 << a | 1 << b for a in range(64) for b in range(a + 1))], np.uint64
    ).view(np.int64)
    for fingerprint in np.random.default_rng(0).integers(-(2**63), 2**63, 50):
        probed_anchors, _ = probe_code.anchors(np.array([fingerprint]))
        neighbour_anchors, source_indices = index_code.anchors(fingerprint ^ flip_masks)
        assert len(set(probed_anchors)) == len(
            probed_anchors
        ) < 1000 and source_indices.tolist() == list(range(len(flip_masks)))
        assert set(neighbour_anchors) == set(probed_anchors)


@pytest.mark.parametrize(("distance", "crowd"), [(2, 1024), (2, 2), (3, 2)])
def test_finds_all_pairs_in_sparse_and_skewed_buckets(spark, distance, crowd):
    rng = random.Random(crowd)
    centres = [rng.getrandbits(64) for _ in range(6)]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(0, 64, 5), rng.randint(0, 4)))
        for centre in centres * 60
    }
    values = np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    actual = set(
        map(
            tuple,
            simhash.find_near_pairs(
                fingerprints_df, distance, crowd, ScratchDir(spark)
            ).collect(),
        )
    )
    assert actual == {
        (a, b)
        for a in values
        for b in values
        if a < b and ((a ^ b) % 2**64).bit_count() <= distance
    }


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(-500, 500), 300)
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *((max(nodes[200:]), node) for node in nodes[200:]),
    ]
    actual = components.find_component_roots(
        spark.createDataFrame(edges, "a long, b long"), ScratchDir(spark)
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        pair
        for pair in reference_connected_components(nodes, edges).items()
        if pair[0] != pair[1]
    )


def test_simhash_groups_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = brute_force_near_duplicates(
        queries.read(spark, data_dir).select("doc_id", "text").collect()
    )
    actual = queries.simhash_groups(spark, data_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (doc_id, f"{value:016x}", group) for doc_id, value, group in expected
    )


def test_anchor_join_does_not_broadcast(spark, capsys):
    with ScratchDir(spark) as scratch:
        fingerprints_df = scratch.materialize(
            spark.range(50).selectExpr("xxhash64(id) AS fingerprint")
        )
        pairs_df = simhash.find_near_pairs(fingerprints_df, 2, 1024, scratch)
        pairs_df.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_group_assignment_does_not_broadcast_documents_or_fingerprints(
    spark, capsys, monkeypatch
):
    plans, original_store = [], frames.store

    def explain_and_store(df, scratch):
        df.explain()
        plans.append(capsys.readouterr().out)
        return original_store(df, scratch)

    monkeypatch.setattr(frames, "store", explain_and_store)
    simhash.find_near_duplicates(
        corpus.documents(spark, [(n, corpus.generate_text(n, 20)) for n in range(5)])
    )
    assert all(
        "SortMergeJoin" in plan and "Broadcast" not in plan for plan in plans[-2:]
    )
