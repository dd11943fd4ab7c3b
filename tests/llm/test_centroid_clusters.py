"""Clustering over blocks of dimensions, compared with plain Lloyd rounds in one array."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from retentio.llm import centroid_clusters

EMBEDDINGS = "vec_id long, embedding array<float>, cluster string"
RESULT = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]


def plain(rows: list, clusters: int, rounds: int, dimensions: int) -> list[tuple]:
    """All expected result rows, sorted."""
    kept = [
        (i, np.floor(256 * np.array(v, dtype=np.float64)).astype(np.int64))
        for i, v, _ in rows
        if v is not None and len(v) == dimensions and all(x is not None and np.isfinite(x) for x in v)
    ]
    kept.sort(key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    points = np.array([v for _, v in kept])
    centroids = points[:clusters].copy()
    for turn in range(rounds + 1):
        distances = ((points[:, None] - centroids) ** 2).sum(2)
        labels = distances.argmin(1)
        for k in set(labels.tolist()) if turn < rounds else ():
            centroids[k] = points[labels == k].sum(0) // (labels == k).sum()
    least = distances.min(1)
    return sorted(
        (i, int(k), int(d), int(least[labels == k].sum()), int(least.sum()),
         hashlib.sha256(",".join(map(str, centroids[k].tolist())).encode()).hexdigest())
        for (i, _), k, d in zip(kept, labels, least, strict=True)
    )


@pytest.fixture(scope="module")
def rows():
    """Random vectors, a crowd of equal ones, and vectors that can't be used. `cluster` is a clashing extra column."""
    rng = np.random.default_rng(3)
    found = [(i, rng.normal(size=6).tolist(), "x") for i in range(300)] + [(i, [0.5] * 6, None) for i in range(300, 450)]
    return found + [(900, None, ""), (901, [], ""), (902, [1.0] * 5, ""), (903, [float("nan")] + [0.0] * 5, ""), (904, [None] + [0.0] * 5, ""), (905, [float("-inf")] * 6, "")]


@pytest.mark.parametrize("clusters", [1, 7, 1000])
def test_clusters_equal_plain_rounds(spark, rows, clusters, tmp_path, monkeypatch):
    monkeypatch.setattr(centroid_clusters, "ROWS_OF_BLOCK", 50)
    spark.createDataFrame(rows, EMBEDDINGS).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = centroid_clusters.cluster_embeddings(spark, str(tmp_path), clusters, rounds=4, dimensions=6)
    assert got.columns == RESULT
    assert sorted(map(tuple, got.collect())) == plain(rows, clusters, 4, 6)


def test_dimension_blocks_of_any_width_agree(spark, rows):
    whole = [(i, [int(256 * x) for x in v]) for i, v, _ in rows[:200]]
    vectors = spark.createDataFrame(whole, "vec_id long, vector array<long>")
    start = np.array([v for _, v in whole[:5]])
    results = [centroid_clusters.lloyd(vectors, start, 3, width) for width in (1, 4, 6)]
    first, *others = [sorted(map(tuple, found.collect())) for found, _ in results]
    assert all(first == other for other in others)
    assert all((results[0][1] == centroids).all() for _, centroids in results)


def test_no_vectors_give_no_rows(spark, tmp_path):
    spark.createDataFrame([(1, None, None)], EMBEDDINGS).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = centroid_clusters.cluster_embeddings(spark, str(tmp_path))
    assert got.columns == RESULT and got.count() == 0
