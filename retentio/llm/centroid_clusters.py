"""Lloyd's k-means over vectors whose dimensions are dealt to different tasks.

Vectors are cut into rectangles: a block of rows times a block of columns. A
task knows only the slice of the centroids for the columns of its rectangle
and returns exact partial distances. These are added up for each block of
rows, which gives the nearest centroids. The labels then go back to the
rectangles, and each block of columns moves its own slice of the centroids.

All arithmetic is on whole numbers, so results don't depend on partitioning.
Apart from the centroids (clusters x dimensions numbers) nothing reaches the
driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.lineage import saved

ROWS_OF_BLOCK = 4096
RECTANGLE = "block string, shard int, ids binary, part binary"


def fixed_point(embedding: Column, dimensions: int, scale: int) -> Column:
    """The vector as whole numbers floor(scale * x), or NULL if it isn't `dimensions` finite numbers."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    return F.when((F.size(embedding) == dimensions) & finite, whole)


def rectangles(vectors: DataFrame, width: int) -> DataFrame:
    """`vectors` (vec_id, vector) cut into blocks of rows and of `width` columns, as packed 64-bit numbers."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        task, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, len(batch), ROWS_OF_BLOCK):
                rows = batch.iloc[at : at + ROWS_OF_BLOCK]
                matrix = np.stack(rows["vector"].to_numpy()).astype(np.int64)
                ids = rows["vec_id"].to_numpy(dtype=np.int64).tobytes()
                parts = [matrix[:, c : c + width].tobytes() for c in range(0, matrix.shape[1], width)]
                yield pd.DataFrame({
                    "block": f"{task}-{number}", "shard": range(len(parts)), "ids": [ids] + [b""] * (len(parts) - 1), "part": parts,
                })
                number += 1

    return vectors.select("vec_id", "vector").mapInPandas(cut, RECTANGLE)


def partial_distances(part: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of rows to centroids over one block of columns, in the smallest type that holds them."""
    squared = (part * part).sum(1)[:, None] - 2 * (part @ centroids.T) + (centroids * centroids).sum(1)
    return squared.astype(np.min_scalar_type(squared.max()))


def added(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sum of partial distances."""
    return a.astype(np.int64) + b


def cluster_sums(part: np.ndarray, labels: np.ndarray, clusters: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum and number of the rows of each cluster."""
    order = np.argsort(labels, kind="stable")
    present, starts, counts = np.unique(labels[order], return_index=True, return_counts=True)
    sums, sizes = np.zeros((clusters, part.shape[1]), np.int64), np.zeros(clusters, np.int64)
    sums[present], sizes[present] = np.add.reduceat(part[order], starts), counts
    return sums, sizes


def moved(slice_: np.ndarray, sums: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The centroid slice after one round; centroids without rows stay."""
    return np.where(sizes[:, None] > 0, sums // np.maximum(sizes, 1)[:, None], slice_)


def nearest(columns: RDD, slices: list[np.ndarray], tasks: int) -> RDD:
    """(block, full distances of its rows to all centroids), from partial distances of each block of columns."""
    return columns.map(lambda item: (item[0][0], partial_distances(item[1], slices[item[0][1]]))).reduceByKey(added, tasks)


def lloyd(vectors: DataFrame, start: np.ndarray, rounds: int, width: int = 16) -> tuple[DataFrame, np.ndarray]:
    """Cluster `vectors` (vec_id, vector of whole numbers) from the centroids `start` in `rounds` rounds.

    Returns (vec_id, cluster, distance) for each vector and the final
    centroids. Of equally near centroids the first counts. Components must
    stay under 2 ** 27 for distances to fit into 64 bits. `width` is the
    number of dimensions that a task handles at a time.
    """
    session, clusters = vectors.sparkSession, len(start)
    tasks = int(session.conf.get("spark.sql.shuffle.partitions"))
    cut = saved(rectangles(vectors, width))
    slices = [start[:, c : c + width] for c in range(0, start.shape[1], width)]
    widths = [s.shape[1] for s in slices]
    columns = (
        cut.select("block", "shard", "part").rdd
        .map(lambda r: ((r[0], r[1]), np.frombuffer(r[2], np.int64).reshape(-1, widths[r[1]])))
        .partitionBy(tasks)
    )
    for _ in range(rounds):
        labels = nearest(columns, slices, tasks).mapValues(lambda d: d.argmin(1).astype(np.min_scalar_type(clusters)))
        told = labels.flatMap(lambda item: [((item[0], shard), item[1]) for shard in range(len(widths))]).partitionBy(tasks)
        sums = columns.join(told, tasks).map(lambda item: (item[0][1], cluster_sums(*item[1], clusters)))
        totals = sums.reduceByKey(lambda a, b: (a[0] + b[0], a[1] + b[1]), len(widths))
        now = slices
        new = totals.map(lambda item: (item[0], moved(now[item[0]], *item[1]))).collectAsMap()
        slices = [new.get(shard, old) for shard, old in enumerate(slices)]

    def packed(distances: np.ndarray) -> tuple[bytearray, bytearray]:
        labels = distances.argmin(1)
        least = np.take_along_axis(distances, labels[:, None], 1)[:, 0]
        return bytearray(labels.astype(np.int32).tobytes()), bytearray(least.astype(np.int64).tobytes())

    def unpacked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, labels, least in zip(batch["ids"], batch["labels"], batch["least"], strict=True):
                yield pd.DataFrame({
                    "vec_id": np.frombuffer(ids, np.int64), "cluster": np.frombuffer(labels, np.int32),
                    "distance": np.frombuffer(least, np.int64),
                })

    final = nearest(columns, slices, tasks).map(lambda item: (item[0], *packed(item[1])))
    found = session.createDataFrame(final, "block string, labels binary, least binary", verifySchema=False)
    rows = cut.where("shard = 0").select("block", "ids").join(found, "block").select("ids", "labels", "least")
    return rows.mapInPandas(unpacked, "vec_id bigint, cluster int, distance bigint"), np.hstack(slices)


def first_by_hash(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The `clusters` vectors with the smallest SHA-256 of `seed:vec_id`, in that order."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(drawn, "vector").select("vector").limit(clusters).collect()
    return np.array([row[0] for row in rows], dtype=np.int64)


def cluster_embeddings(
    spark: SparkSession, folder: str, clusters: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256, seed: int = 2
) -> DataFrame:
    """Clusters of all embeddings of `folder`, with the inertia and a digest of each vector's centroid.

    One row for each vector of `dimensions` finite components: vec_id,
    cluster, distance (squared), cluster_inertia, inertia and
    centroid_sha256. Other vectors, NULL included, are left out. With fewer
    vectors than `clusters` each starts a cluster; repeated vectors lie in the
    same cluster. An empty table gives no rows.
    """
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    vectors = table.select("vec_id", fixed_point(F.col("embedding"), dimensions, scale).alias("vector")).where("vector IS NOT NULL")
    start = first_by_hash(vectors, clusters, seed)
    columns = "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    if not len(start):
        return spark.createDataFrame([], columns)
    rows, centroids = lloyd(vectors, start, rounds)
    rows = saved(rows)
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    inertia = dict(rows.groupBy("cluster").agg(F.sum("distance")).collect())  # at most `clusters` rows
    total = sum(inertia.values())
    about = spark.createDataFrame(
        [(i, inertia.get(i, 0), total, digest) for i, digest in digests],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string",
    )
    return rows.join(F.broadcast(about), "cluster").select(*[c.split()[0] for c in columns.split(", ")])
