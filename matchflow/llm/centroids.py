"""Cluster vectors around centroids with Spark's own expressions only.

Every round reads the stored vectors once. Distances to the centroids, which are literals of the plan, come from ``zip_with`` and
``aggregate``; sums of the components by cluster move the centroids. Nothing but those sums, a few numbers for each cluster, reaches
the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm.common import read_corpus
from matchflow.llm.top_k import quantise
from matchflow.session import scratch_path

CLUSTERS = 8
ROUNDS = 10
DIMENSIONS = 64
SEED = 3

Centroids = list[list[int]]


def _whole(numbers: list[int]) -> Column:
    return F.lit(numbers).cast("array<long>")


def _nearest(x: Column, centroids: Centroids) -> Column:
    """Squared distance and number of the nearest centroid; of equally near ones the first."""
    def squared(centre: list[int]) -> Column:
        return F.aggregate(F.zip_with(x, _whole(centre), lambda a, b: (a - b) * (a - b)), F.lit(0).cast("long"), lambda total, part: total + part)

    return F.array_min(F.array(*[F.struct(squared(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids)]))


def _first_centroids(vectors: DataFrame, clusters: int, seed: int) -> Centroids:
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [r["x"] for r in vectors.orderBy(mark.asc_nulls_last(), "x").select("x").limit(clusters).collect()]


def _moved(vectors: DataFrame, centroids: Centroids) -> Centroids:
    """Each centroid moved to the floor of its vectors' mean; those without vectors stay."""
    size = len(centroids[0])
    near = vectors.select("x", _nearest(F.col("x"), centroids)["cluster"].alias("cluster"))
    sums = near.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.col("x")[i]).alias(f"s{i}") for i in range(size)])
    moved = list(centroids)
    for row in sums.collect():
        moved[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(size)]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, seed: int = SEED) -> DataFrame:
    """``vec_id``, ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia`` and the ``centroid`` of every vector.

    Components count as floor(1024 * x), so all sums and distances are exact whole numbers and reruns agree. The first centroids are
    the vectors whose ids have the smallest seeded hashes. Vectors that are null, of another length, or hold a null or non-finite
    component take no part. Repeated rows count once each; a null id is as good as any but starts no cluster while others can. With
    fewer vectors than clusters every vector starts one; an empty table gives no rows. Other columns are ignored. Distances beyond
    64 bits (components of over about 100,000) end in an arithmetic error.
    """
    spark = vectors.sparkSession
    path = scratch_path(spark, "vectors")
    quantise(vectors).filter(F.col("dims") == dimensions).select("vec_id", "x").write.parquet(path)
    stored = spark.read.parquet(path)
    centroids = _first_centroids(stored, clusters, seed)
    if not centroids:
        return stored.select("vec_id", F.lit(0).alias("cluster"), *[F.lit(0).cast("long").alias(c) for c in ("distance", "cluster_inertia", "inertia")],
                             F.col("x").alias("centroid"))
    for _ in range(rounds):
        before, centroids = centroids, _moved(stored, centroids)
        if centroids == before:  # all further rounds would leave them too
            break
    path = scratch_path(spark, "clusters")
    stored.select("vec_id", _nearest(F.col("x"), centroids).alias("near")).select("vec_id", "near.*").write.parquet(path)
    found = spark.read.parquet(path)
    sums = {r["cluster"]: r["sum"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    of_cluster = lambda values: F.element_at(values, F.col("cluster") + 1)
    return found.select("vec_id", "cluster", "distance", of_cluster(_whole([sums.get(i, 0) for i in range(len(centroids))])).alias("cluster_inertia"),
                        F.lit(sum(sums.values())).cast("long").alias("inertia"), of_cluster(F.array(*map(_whole, centroids))).alias("centroid"))


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Eight clusters of the embeddings; a hash stands for each centroid."""
    return cluster_vectors(read_corpus(spark, base, "embeddings")).withColumn(
        "centroid_sha256", F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)).drop("centroid")
