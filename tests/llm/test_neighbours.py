import tracemalloc
from dataclasses import replace

import numpy as np

from spendloom.llm import queries
from spendloom.llm.graph_partition import partition_graph, build_knn_graph
from spendloom.llm.neighbours import build_index, search
from spendloom.llm.vectors import Vectors, nearest_in_block
from tests.llm.support import with_colliding_columns
from tests.support.tables import assert_rows, frame, collect_rows, read_rows


def make_vectors_df(spark, rows):
    return with_colliding_columns(
        frame(spark, "vec_id long, embedding array<double>", rows)
    )


def brute_force_neighbours(rows, query_ids, k=5):
    unit_vectors = {
        vec_id: np.array(vector) / np.linalg.norm(vector) for vec_id, vector in rows
    }
    for query_id in query_ids:
        nearest = sorted(
            (-float(np.sum(unit_vectors[query_id] * vector)), vec_id)
            for vec_id, vector in unit_vectors.items()
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(nearest[:k], 1)
        )


def recall(results_df, exact_neighbours):
    expected_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in exact_neighbours}
    return len(
        expected_pairs
        & {(query_id, vec_id) for query_id, _, vec_id, _ in collect_rows(results_df)}
    ) / len(expected_pairs)


def generate_clustered_vectors(n):
    rng = np.random.default_rng(1)
    return rng.normal(size=(16, 12))[np.arange(n) % 16] + rng.normal(0, 0.2, (n, 12))


def test_graph_partitions_are_balanced_with_low_edge_cut():
    points = generate_clustered_vectors(1000)
    graph = build_knn_graph(points / np.linalg.norm(points, axis=1, keepdims=True), 10)
    partition_ids = partition_graph(graph, 7, np.random.default_rng(0))
    assert np.ptp(np.bincount(partition_ids, minlength=7)) <= 1
    assert np.mean(partition_ids[graph] == partition_ids[:, None]) > 0.75


def test_recall_on_sample_embeddings(spark, medium_data):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_rows(medium_data, "embeddings")
    ]
    exact_neighbours = brute_force_neighbours(
        rows, [vec_id for vec_id, _ in rows if vec_id % 50 == 0]
    )
    assert (
        recall(queries.nearest_neighbours(spark, medium_data), exact_neighbours) >= 0.9
    )


def test_clustered_vectors_need_few_probes_and_full_probe_is_exact_despite_duplicates(
    spark,
):
    points = generate_clustered_vectors(1500)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    index = build_index(make_vectors_df(spark, rows))
    queries_df = make_vectors_df(spark, rows[::25])
    exact_neighbours = list(brute_force_neighbours(rows, range(0, 1500, 25)))

    assert index.part_sizes.sum() == len(rows)
    assert index.n_probes <= len(index.part_sizes) / 4
    assert recall(search(index, queries_df), exact_neighbours) >= 0.9
    assert_rows(
        search(
            replace(index, n_probes=len(index.part_sizes)),
            queries_df,
            block_values=12 * 40,
        ),
        exact_neighbours,
    )


def test_index_partitions_are_subdivided_when_table_exceeds_sample(spark):
    rows = list(enumerate(generate_clustered_vectors(6400).tolist()))
    index = build_index(make_vectors_df(spark, rows), sample_rows=256)
    exact_neighbours = brute_force_neighbours(rows, range(0, 6400, 200))

    assert len(index.router.n_children) == 256 // 32
    assert len(index.part_sizes) > 3 * len(index.router.n_children)
    assert index.part_sizes.sum() == len(rows)
    assert index.n_probes <= len(index.part_sizes) / 4
    assert (
        recall(search(index, make_vectors_df(spark, rows[::200])), exact_neighbours)
        >= 0.9
    )


def test_block_with_tied_cosine_similarities_is_ranked_in_bounded_memory():
    orthogonal = Vectors(np.arange(400), np.eye(400))
    tracemalloc.start()
    ((query_ids, vec_ids, _),) = nearest_in_block(orthogonal, orthogonal, 2)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert query_ids.tolist() == sorted([*range(400)] * 2)
    assert vec_ids.tolist() == [1, 2, 0, 2, *[0, 1] * 398]
    assert peak_bytes < 100_000_000


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [3e200, 4e200]),
        (2, [1e-200]),
        (2, [1e-200]),
        (3, [0.0, 2.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = make_vectors_df(spark, [*rows, *enumerate(invalid_vectors, 10)])
    assert_rows(
        search(build_index(vectors_df), vectors_df),
        brute_force_neighbours([(1, [3, 4]), (2, [1, 0]), (3, [0, 1])], [1, 2, 3]),
    )


def test_empty_index_returns_no_results(spark):
    assert_rows(
        search(
            build_index(make_vectors_df(spark, [])),
            make_vectors_df(spark, [(1, [1.0, 2.0])]),
        ),
        [],
    )
