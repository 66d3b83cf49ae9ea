"""Test SimHash and embedding clusters against a brute-force pairwise comparison."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from reelhouse.llm import embeddings, queries, simhash
from reelhouse.llm.clusters import with_connected_components
from reelhouse.llm.frames import read
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    connected_component_ids,
    generate_random_text,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def expected_groups(docs):
    ids = [doc[0] for doc in docs]
    fingerprints = [reference_simhash(doc[1]) for doc in docs]
    is_similar = lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4
    return list(
        zip(ids, fingerprints, connected_component_ids(ids, is_similar), strict=True)
    )


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(1)
    texts = [None, "", " ", "One", "one", "a b c", "a b c d", "a b c d e", "É x", "é x"]
    texts.append(generate_random_text(rng, 20_000))
    for _ in range(4):
        words = generate_random_text(rng, 400).split()
        for _ in range(12):
            words[rng.randrange(400)] = "edit"
            texts.append(" ".join(words))
    rows = list(zip(rng.sample(range(500), len(texts)), texts, strict=True))
    return [
        *rows,
        rows[20],
        (rows[21][0], "another text"),
        (None, "a b c"),
        (None, "nameless"),
    ]


def test_simhash_clusters_match_brute_force(spark, docs):
    actual = simhash.find_near_duplicates(
        create_documents_df(spark, docs), tile_rows=3
    ).collect()
    assert to_multiset(
        (i, bits % 2**64, component_id) for i, bits, component_id in actual
    ) == to_multiset(expected_groups(docs))


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark, docs):
    docs_df = create_documents_df(spark, docs)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    # Two unrelated texts share a doc_id, so their clusters have the same component ID.
    clusters = {
        (row[2], doc[1] == "another text")
        for row, doc in zip(expected_groups(docs), docs)
    }
    assert to_multiset(
        [row.doc_id] for row in deduplicated_df.collect()
    ) == to_multiset([component_id] for component_id, _ in clusters)


@pytest.mark.parametrize("n_segments, max_distance", [(2, 4), (3, 4), (3, 1)])
def test_probing_finds_all_edges_at_max_hamming_distance(
    spark, n_segments, max_distance
):
    rng, fingerprints = random.Random(2), set()
    for _ in range(150):
        base_hash = rng.getrandbits(64)
        flipped_bits = rng.sample(
            range(64), rng.choice([max_distance, max_distance + 1])
        )
        fingerprints |= {base_hash, base_hash ^ sum(1 << bit for bit in flipped_bits)}
    fingerprints = sorted(fingerprints)
    rows = [
        (bits - (bits >> 63 << 64), index) for index, bits in enumerate(fingerprints)
    ]
    nodes_df = spark.createDataFrame(rows, "node long, first_id long")
    components_df = with_connected_components(
        nodes_df, simhash.find_hamming_edges(nodes_df, max_distance, n_segments, 100)
    )
    is_similar = (
        lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance
    )
    assert [
        row.component_id for row in components_df.orderBy("first_id").collect()
    ] == connected_component_ids(list(range(len(fingerprints))), is_similar)


def test_dense_cluster_is_tiled_and_connected_without_emitting_all_pairs(spark):
    cluster_rows = [(1 << i | 1 << j,) for i in range(64) for j in range(i)]
    nodes_df = spark.createDataFrame(
        [(bits - (bits >> 63 << 64),) for (bits,) in cluster_rows], "node long"
    )
    edges_df = simhash.find_hamming_edges(
        nodes_df, max_distance=4, n_segments=3, tile_rows=200
    ).cache()
    # All two million pairs are within max_distance.
    assert edges_df.count() < 20 * len(cluster_rows)
    components_df = with_connected_components(
        nodes_df.selectExpr("node", "node AS first_id"), edges_df
    )
    assert components_df.select("component_id").distinct().count() == 1


def test_simhash_query_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert to_multiset(
        queries.simhash_groups(spark, sample_dir).collect()
    ) == to_multiset(
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, bits, component_id in expected_groups(docs)
    )


def expected_vector_groups(rows):
    def normalize(vector):
        if (
            vector
            and None not in vector
            and all(map(math.isfinite, vector))
            and any(vector)
        ):
            return np.array(vector) / math.hypot(*vector)
        return np.zeros(0)

    ids = [row[0] for row in rows]
    unit_vectors = [normalize(row[1]) for row in rows]
    is_similar = (
        lambda i, j: len(unit_vectors[i]) == len(unit_vectors[j])
        and unit_vectors[i] @ unit_vectors[j] >= 0.9
    )
    for i, component_id in enumerate(connected_component_ids(ids, is_similar)):
        n_neighbors = sum(is_similar(i, j) for j in range(len(rows)) if j != i)
        yield ids[i], n_neighbors, component_id, ids[i] == component_id


@pytest.mark.parametrize("tile_rows", [8, 2048])
def test_embedding_clusters_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(3)
    dense_cluster = rng.normal(size=16) + 0.3 * rng.normal(size=(60, 16))
    chain = [[math.cos(0.4 * i), math.sin(0.4 * i), 0.0] for i in range(9)]
    vectors = [
        *dense_cluster.tolist(),
        *rng.normal(size=(40, 16)).tolist(),
        *chain,
        *[chain[0]] * 5,
    ]
    vectors += [[1e200, 1e200], [1e-200, 1e-200], None, [], [0.0, 0.0], [0.0, 0.0]]
    vectors += [[1.0, None], [1.0, math.nan], [1.0, math.nan], [1.0, math.inf]]
    vectors += [[1.0], [None, 1.0], [3.0, 0.0, 0.0, 0.0], [3.0, -0.0, 0.0, 0.0]]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors, strict=True))
    rows += [rows[0], (rows[1][0], [5.0]), (None, chain[3]), (None, None)]
    vectors_df = spark.createDataFrame(
        [(*row, 1, 2) for row in rows],
        "vec_id long, embedding array<double>, node int, n_rows int",
    )
    actual = embeddings.find_near_duplicate_vectors(
        vectors_df, tile_rows=tile_rows
    ).collect()
    assert to_multiset(actual) == to_multiset(expected_vector_groups(rows))


def test_embedding_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = read(spark, sample_dir, "embeddings").select("vec_id", "embedding").collect()
    actual = queries.embedding_groups(spark, sample_dir).collect()
    assert to_multiset(actual) == to_multiset(expected_vector_groups(rows))


def test_recall_for_pairs_just_above_similarity_threshold(spark):
    base, orthogonal = np.random.default_rng(6).normal(size=(2, 5000, 64))
    orthogonal -= base * ((orthogonal * base).sum(1) / (base * base).sum(1))[:, None]
    base, orthogonal = (
        x / np.linalg.norm(x, axis=1, keepdims=True) for x in (base, orthogonal)
    )
    vectors = np.concatenate(
        [base, 0.9005 * base + math.sqrt(1 - 0.9005**2) * orthogonal]
    ).tolist()
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(10_000), "embedding": vectors})
    )
    matched_df = embeddings.find_near_duplicate_vectors(vectors_df).where(
        "component_id = vec_id - 5000"
    )
    assert matched_df.count() >= 4995


@pytest.mark.parametrize("n_vectors", [0, 10**4, 10**9])
def test_lsh_plan_bounds_miss_rate_and_bucket_size(n_vectors):
    n_tables, n_bits = embeddings.plan_lsh_tables(n_vectors, 0.9, 1e-4)
    assert (1 - (1 - math.acos(0.9) / math.pi) ** n_bits) ** n_tables <= 1e-4
    assert n_vectors / 2**n_bits <= 256


def test_max_sketch_distance_meets_miss_rate_at_similarity_threshold():
    hamming_distances = np.random.default_rng(0).binomial(
        256, math.acos(0.9) / math.pi, 1_000_000
    )
    max_distance = embeddings.compute_max_sketch_distance(0.9, 1e-3)
    assert (
        (hamming_distances > max_distance).mean()
        <= 1e-3
        < (hamming_distances > max_distance - 1).mean()
    )


def test_lsh_prefilter_keeps_only_vectors_with_a_neighbor(spark, monkeypatch):
    rng = np.random.default_rng(4)
    singletons, base = rng.normal(size=(2, 300, 128))
    orthogonal = rng.normal(size=base.shape)
    orthogonal -= base * ((orthogonal * base).sum(1) / (base * base).sum(1))[:, None]
    base, orthogonal = (
        x / np.linalg.norm(x, axis=1, keepdims=True) for x in (base, orthogonal)
    )
    neighbors = 0.901 * base + math.sqrt(1 - 0.901**2) * orthogonal
    rows = list(enumerate(np.concatenate([singletons, base, neighbors]).tolist()))
    candidate_dfs = []
    original_prefilter = embeddings._promising_entries
    monkeypatch.setattr(
        embeddings,
        "_promising_entries",
        lambda *args: candidate_dfs.append(original_prefilter(*args))
        or candidate_dfs[0],
    )
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    # 10-bit keys need more LSH tables than one sketch covers, forcing multiple passes.
    monkeypatch.setattr(embeddings, "_FEWEST_BITS", 10)
    actual = embeddings.find_near_duplicate_vectors(
        vectors_df, miss_rate=1e-6
    ).collect()
    assert to_multiset(actual) == to_multiset(
        (i, int(i >= 300), i - 300 * (i >= 600), i < 600) for i in range(len(rows))
    )
    assert candidate_dfs[0].select("node").distinct().count() == 600


def test_empty_input_returns_no_clusters(spark):
    assert simhash.find_near_duplicates(create_documents_df(spark, [])).collect() == []
    empty_df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embeddings.find_near_duplicate_vectors(empty_df).collect() == []
