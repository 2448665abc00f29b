"""Approximate nearest neighbours through learned partitions.

A bounded sample of vectors is linked to its nearest neighbours. The graph is
halved again and again into parts of equal size that few links cross, and a
softmax classifier learns which part a vector belongs to. Every vector is then
stored under its most probable part. A query visits as many parts as the sample
needed to find nearly all of its neighbours, and ranks all vectors there by
exact distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlekit.llm.arrays import whole_groups

SAMPLE = 4096
HALVINGS = 5
NEIGHBOURS = 10
FOUND_IN_SAMPLE = 0.985
BLOCK = 4096


def neighbour_graph(vectors: np.ndarray, count: int) -> np.ndarray:
    """Rows of each vector's nearest others."""
    near = []
    norms = (vectors**2).sum(axis=1)
    for at in range(0, len(vectors), 512):
        distance = norms - 2 * vectors[at : at + 512] @ vectors.T
        distance[np.arange(len(distance)), at + np.arange(len(distance))] = np.inf
        near.append(np.argpartition(distance, count - 1, axis=1)[:, :count])
    return np.concatenate(near)


def balanced_parts(near: np.ndarray, halvings: int) -> np.ndarray:
    """Part of each graph node. A halving splits at the median of a smooth function on the graph."""
    part = np.zeros(len(near), dtype=np.int64)
    random = np.random.default_rng(5)
    source, target = np.repeat(np.arange(len(near)), near.shape[1]), near.ravel()
    for _ in range(halvings):
        inside = part[source] == part[target]
        a, b = np.r_[source[inside], target[inside]], np.r_[target[inside], source[inside]]
        degree = np.bincount(a, minlength=len(part)) + 1.0
        sizes = np.bincount(part)
        value = random.normal(size=len(part))
        for _ in range(60):
            value = (value + np.bincount(a, weights=value[b], minlength=len(part))) / degree
            value -= (np.bincount(part, weights=value) / np.maximum(sizes, 1))[part]
            value /= np.sqrt(np.bincount(part, weights=value**2) / np.maximum(sizes, 1) + 1e-30)[part]
        order = np.lexsort((value, part))
        rank = np.empty(len(part), dtype=np.int64)
        rank[order] = np.arange(len(part))
        first = np.r_[0, np.cumsum(sizes)[:-1]]
        part = 2 * part + (rank - first[part] >= (sizes[part] + 1) // 2)
    return part


class Router:
    """A softmax classifier over parts, on standardised vectors."""

    def __init__(self, vectors: np.ndarray, part: np.ndarray, parts: int):
        self.centre, self.scale = vectors.mean(axis=0), vectors.std(axis=0) + 1e-9
        x = self._input(vectors)
        self.weights = np.zeros((x.shape[1], parts))
        wanted = np.eye(parts)[part]
        speed = np.zeros_like(self.weights)
        for _ in range(300):
            speed = 0.9 * speed + x.T @ (wanted - self.chances(vectors)) / len(x) - 1e-4 * self.weights
            self.weights += speed

    def _input(self, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack([(vectors - self.centre) / self.scale, np.ones(len(vectors))])

    def chances(self, vectors: np.ndarray) -> np.ndarray:
        scores = self._input(vectors) @ self.weights
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def most_probable(self, vectors: np.ndarray) -> np.ndarray:
        """Parts of each vector, the most probable first."""
        return np.argsort(-self.chances(vectors), axis=1, kind="stable")


def fit_router(vectors: np.ndarray) -> tuple[Router, int]:
    """A router, and how many parts a query must visit."""
    count = min(NEIGHBOURS, len(vectors) - 1)
    halvings = min(HALVINGS, max(0, int(np.log2(max(1, len(vectors) // 64)))))
    if count < 1 or not halvings:
        return Router(vectors, np.zeros(len(vectors), dtype=np.int64), 1), 1
    near = neighbour_graph(vectors, count)
    router = Router(vectors, balanced_parts(near, halvings), 1 << halvings)
    ranked = router.most_probable(vectors)
    places = np.argsort(ranked, axis=1)
    needed = np.take_along_axis(places, ranked[near, 0], axis=1)
    return router, int(np.quantile(needed, FOUND_IN_SAMPLE, method="higher")) + 1


def _nearest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nearest vectors of one block for each query sent to it."""
    for table, bounds in whole_groups(batches, ["part", "block"]):
        ids, query = table["vec_id"].to_numpy(), table["query"].to_numpy()
        values = table["embedding"].combine_chunks()
        vectors = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)
        out: list[np.ndarray] = []
        for start, end in zip(bounds[:-1], bounds[1:]):
            asked = start + np.flatnonzero(query[start:end])
            stored = start + np.flatnonzero(~query[start:end])
            for one in asked:
                others = stored[ids[stored] != ids[one]]
                distance = np.sqrt(((vectors[others] - vectors[one]) ** 2).sum(axis=1))
                names, nearest = ids[others], np.lexsort((ids[others], distance))
                _, first = np.unique(names[nearest], return_index=True)
                best = nearest[np.sort(first)[:NEIGHBOURS]]
                out.append(np.rec.fromarrays([np.full(len(best), ids[one]), names[best], distance[best]], names="q,v,d"))
        if out:
            found = np.concatenate(out)
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(found[c])) for c in "qvd"], names=["query_id", "vec_id", "score"])


def usable(size: int | None = None) -> Column:
    """Rows with an id and a vector that is finite, not all zero and of the given size."""
    finite = F.expr("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)")
    return F.coalesce(F.col("vec_id").isNotNull() & finite & (F.size("embedding") == size if size else F.lit(True)), F.lit(False))


def nearest_neighbours(embeddings: DataFrame, queries: Column) -> DataFrame:
    """The ten nearest vectors of every query among all other rows of `embeddings`.

    `embeddings` has vec_id and embedding (array of numbers); other columns are
    ignored. `queries` is a boolean Column that picks the queries. Returns
    query_id, rank (from 1), vec_id and score (Euclidean distance in double
    precision), ties to the smaller vec_id. Rows without an id and vectors that
    are null, zero, not finite or of another size than most take no part.
    Several rows of one vec_id count as one: the nearest of its vectors stands.
    The router is fitted on at most SAMPLE vectors, picked by a hash of the id.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    empty = "query_id long, rank int, vec_id long, score double"
    usual = rows.where(usable()).groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if usual is None:
        return spark.createDataFrame([], empty)
    rows = rows.where(usable(usual["size"]))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()["embedding"].combine_chunks()
    router, visits = fit_router(sample.flatten().to_numpy().reshape(len(sample), -1))
    shared = spark.sparkContext.broadcast(router)

    def route(count: int):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    vectors = batch["embedding"].flatten().to_numpy().reshape(batch.num_rows, -1)
                    parts = shared.value.most_probable(vectors)[:, :count].astype(np.int32)
                    lists = pa.FixedSizeListArray.from_arrays(pa.array(parts.ravel()), parts.shape[1]).cast(pa.list_(pa.int32()))
                    yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=["vec_id", "embedding", "parts"])

        return run

    shape = "vec_id long, embedding array<double>, parts array<int>"
    stored = rows.mapInArrow(route(1), shape).withColumn("part", F.col("parts")[0])
    # At most one row per part; large parts are spread over several blocks.
    blocks = stored.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    blocks = F.broadcast(spark.createDataFrame(blocks.collect(), "part int, blocks int"))
    stored = stored.join(blocks, "part").select("part", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int").alias("block"), F.lit(False).alias("query"), "vec_id", "embedding")
    asked = rows.where(queries).mapInArrow(route(visits), shape).withColumn("part", F.explode("parts")).join(blocks, "part")
    asked = asked.select("part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("query"), "vec_id", "embedding")
    found = stored.unionByName(asked).repartition("part", "block").sortWithinPartitions("part", "block").mapInArrow(_nearest, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= NEIGHBOURS).select("query_id", "rank", "vec_id", "score")
