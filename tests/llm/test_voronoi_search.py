import duckdb
import numpy as np
from pyspark.sql import functions as F

from herdlake.definitions import build_sql_statement
from herdlake.llm import queries, voronoi_search
from herdlake.llm.voronoi_search import quantise, top_inner_products
from herdlake.session import report_frame


def make_vectors_df(spark, rows):
    return report_frame(spark, rows, "vec_id long, vector array<long>").selectExpr(
        "*", "'x' AS cell", "'x' AS score"
    )


def brute_force_knn(query_rows, rows, k):
    expected = []
    for query_id, query in dict(query_rows).items():
        scores = {
            n: sum(a * b for a, b in zip(query, v)) for n, v in rows if n != query_id
        }
        top_k_ids = sorted(scores, key=lambda n: (-scores[n], n))[:k]
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_k_ids, 1)
        ]
    return sorted(expected)


def test_sample_embeddings_match_reference_sql(spark, medium_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{medium_dir}/embeddings.parquet").create_view("embeddings")
    expected = conn.sql(build_sql_statement("highest_inner_products")).fetchall()
    assert sorted(queries.nearest_embeddings(spark, medium_dir).collect()) == sorted(
        expected
    )


def test_clustered_data_is_pruned_without_changing_the_result(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(12, 6))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    points = centroids[rng.integers(0, 12, 1500)] + rng.normal(size=(1500, 6)) * 15
    rows = list(enumerate(points.astype(int).tolist()))

    bounds = []
    compute_bounds = voronoi_search._least_distances

    def record_bounds(*args):
        bounds.append(compute_bounds(*args))
        return bounds[-1]

    monkeypatch.setattr(voronoi_search, "_least_distances", record_bounds)
    result_df = top_inner_products(
        make_vectors_df(spark, rows[::20]), make_vectors_df(spark, rows), 5, 4, 400
    )
    assert sorted(result_df.collect()) == brute_force_knn(rows[::20], rows, 5)
    assert np.mean(bounds[0] > 0.3) > 0.6


def test_handles_ties_and_duplicate_zero_ragged_and_large_vectors(spark):
    rng = np.random.default_rng(4)
    rows = [
        (n, [2, 1, -1] if n % 3 else rng.integers(-2, 3, 3).tolist())
        for n in range(120)
    ]
    rows += [
        (200, [0, 0, 0]),
        (201, []),
        (202, [5]),
        (203, [1, 1, 1, 9]),
        (204, [3, 3]),
        (204, [3, 3]),
    ]
    rows += [(205, [2**30 + 1, 1]), (206, [2**30 + 1, 2]), (207, [2**30 + 1, 3])]
    invalid_rows = [(300, None), (301, [1, None]), (None, [9, 9, 9]), (302, [2**40])]
    vectors_df = make_vectors_df(spark, rows + invalid_rows)
    result_df = top_inner_products(
        vectors_df, vectors_df, 4, queries_per_task=30, vectors_per_task=50
    )
    assert sorted(result_df.collect()) == brute_force_knn(rows, rows, 4)


def test_handles_fewer_than_k_vectors_and_empty_tables(spark):
    rows = [(1, [1, 2]), (2, [-3, 1])]
    df = make_vectors_df(spark, rows)
    empty_df = make_vectors_df(spark, [])
    assert sorted(top_inner_products(df, df, 5).collect()) == [
        (1, 1, 2, -1),
        (2, 1, 1, -1),
    ]
    assert top_inner_products(empty_df, df, 5).collect() == []
    assert top_inner_products(df, empty_df, 5).collect() == []


def test_quantise_rounds_down_and_returns_null_for_non_finite_values(spark):
    values = F.expr("array(0.5F, -0.001F, float('nan'), float('-inf'), NULL, 1e30F)")
    assert spark.range(1).select(quantise(values, 256)).first()[0] == [
        128,
        -1,
        *[None] * 4,
    ]
