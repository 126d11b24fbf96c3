"""Nearest vectors by inner product through a hierarchical k-means tree.

The tree is built on a bounded sample; every vector goes to a leaf. A query opens the tree's nodes
best first, by the inner product with their centres, and visits the leaves in that order. How many
leaves each query visits is widened until the neighbours of a few test queries, which are compared
with every vector, are found to the wanted share. A query whose leaves hold too few vectors for a
whole list visits more.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.llm.chunks import read
from jobsift.session import new_run_folder

#: Bounds of what the tree is built and tuned on.
SAMPLE, TEST_QUERIES = 20_000, 200
BRANCHES, LEAF = 16, 200
RECALL = 0.95
#: Vectors of one leaf and queries that visit it, as many as a task compares at a time.
BLOCK, QUERY_BLOCK = 4096, 16_384


class Tree:
    """``centres[i]`` and ``children[i]`` of each node; node 0 is the root, leaves have no children."""

    def __init__(self, sample: np.ndarray, branches: int = BRANCHES, leaf: int = LEAF):
        self.centres, self.children = [sample.mean(axis=0) if len(sample) else np.zeros(1)], [[]]
        random = np.random.default_rng(5)
        todo = [(0, sample)]
        while todo:
            node, own = todo.pop()
            if len(own) <= leaf:
                continue
            centres = own[random.choice(len(own), min(branches, len(own) // 2), replace=False)]
            for _ in range(12):
                nearest = self.nearest(own, centres)
                centres = np.array([own[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)])
            nearest = self.nearest(own, centres)
            parts = [(c, own[nearest == i]) for i, c in enumerate(centres) if (nearest == i).any()]
            if len(parts) > 1:
                for centre, part in parts:
                    self.children[node].append(len(self.centres))
                    todo.append((len(self.centres), part))
                    self.centres.append(centre)
                    self.children.append([])
        self.centres = np.array(self.centres)
        self.leaves = sum(not c for c in self.children)

    @staticmethod
    def nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return (vectors @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        leaves = np.zeros(len(vectors), np.int64)
        todo = [(0, np.arange(len(vectors)))]
        while todo:
            node, own = todo.pop()
            leaves[own] = node
            if self.children[node] and len(own):
                nearest = self.nearest(vectors[own], self.centres[self.children[node]])
                todo += [(child, own[nearest == i]) for i, child in enumerate(self.children[node])]
        return leaves

    def visits(self, query: np.ndarray, leaves: int, sizes: Mapping[int, int] = {}, least: int = 0) -> list[int]:
        """The first leaves that a best-first search reaches, and further ones until they hold ``least`` vectors."""
        products, found, held = self.centres @ query, [], 0
        heap = [(0.0, 0)]
        while heap and (len(found) < leaves or held < least):
            _, node = heapq.heappop(heap)
            if not self.children[node]:
                found.append(node)
                held += sizes.get(node, 0)
            for child in self.children[node]:
                heapq.heappush(heap, (-products[child], child))
        return found


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array | pd.Series) -> np.ndarray:
    return np.array([*column.to_numpy(zero_copy_only=False)] if isinstance(column, pa.Array) else [*column], np.float64)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The places of the k largest scores, ties by the smaller id."""
    if len(scores) > k:
        kept = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        kept = np.arange(len(scores))
    return kept[np.lexsort((ids[kept], -scores[kept]))[:k]]


def likely(scores: np.ndarray, k: int) -> np.ndarray:
    """Places that may be among the k best.

    A matrix product sums in an order of its own, so equal vectors can differ in the last digits.
    """
    if len(scores) <= k:
        return np.arange(len(scores))
    return np.flatnonzero(scores >= np.partition(scores, -k)[-k] - 1e-9 * np.abs(scores).max())


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20, recall: float = RECALL) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k nearest found for each row that ``queries`` selects.

    ``vectors`` has ``vec_id`` and ``embedding``; a row isn't its own neighbour. Null and zero
    vectors and those with null or infinite components take no part, nor do rows without an id.
    Equal vectors are searched for and compared once: of each the ``k + 1`` smallest ids are
    enough for every list. Vectors that repeat an id count as one row each.
    """
    spark = vectors.sparkSession
    folder = new_run_folder(spark, "vectors")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"), queries.alias("asks"))
    rows = rows.where(F.col("vec_id").isNotNull() & usable(F.col("vector"))).withColumn("same", F.xxhash64("vector"))
    order = F.row_number().over(Window.partitionBy("same", "vector").orderBy("vec_id"))
    held = written(rows.withColumn("copy", order).where(F.col("copy") <= k + 1).select("vec_id", "vector", "same", "copy"), "held")
    asked = written(rows.where("asks").select("vec_id", "vector", "same"), "asked")
    distinct = held.where("copy = 1")
    total = distinct.count()
    drawn = distinct.where(F.rand(3) < SAMPLE / max(total, 1)).select("vector").limit(2 * SAMPLE).toPandas()
    tree = Tree(matrix(drawn.vector))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("leaf", pa.array(tree.place(matrix(batch.column("vector")))))

    index = written(held.mapInArrow(place, "vec_id long, vector array<float>, same long, copy int, leaf long"), "index")
    distinct_queries = written(asked.groupBy("same", "vector").agg(F.min("vec_id").alias("query")), "queries")
    tests = distinct_queries.orderBy(F.xxhash64("query")).limit(TEST_QUERIES).toPandas()
    visits = calibrated(tree, index, tests, k, recall)
    sizes = {row.leaf: row["count"] for row in index.groupBy("leaf").count().collect()}

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                batch["leaves"] = [tree.visits(np.array(v, np.float64), visits, sizes, k + 1) for v in batch.vector]
                yield batch[["query", "vector", "leaves"]]

    def compare(own: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple] = []
        if len(own) and len(asking):
            vectors, ids = matrix(own.vector), own.vec_id.to_numpy()
            for at in range(0, len(asking), 1024):
                part = asking.iloc[at : at + 1024]
                asked = matrix(part.vector)
                for query, vector, scores in zip(part["query"], asked, asked @ vectors.T):
                    near = likely(scores, k + 1)
                    exact = (vectors[near] * vector).sum(axis=1)
                    kept = best(exact, ids[near], k + 1)
                    found.append((np.full(len(kept), query), ids[near][kept], exact[kept]))
        columns = map(np.concatenate, zip(*found)) if found else ([], [], [])
        return pd.DataFrame(dict(zip(("query", "vec_id", "score"), columns)))

    routes = distinct_queries.select("query", "vector").mapInPandas(route, "query long, vector array<float>, leaves array<long>")
    routed = written(routes, "routes").select("query", "vector", F.explode("leaves").alias("leaf"))
    own, asking = (side.groupBy("leaf", "block", "query_block") for side in in_blocks(index, routed))
    found = own.cogroup(asking).applyInPandas(compare, "query long, vec_id long, score double")
    near = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("place", F.row_number().over(near)).where(F.col("place") <= k + 1)

    # Every asking row takes the list of its vector without itself.
    lists = found.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("list"))
    lists = distinct_queries.join(lists, "query").select("same", F.col("vector").alias("of"), "list")
    others = F.slice(F.filter("list", lambda near: near["vec_id"] != F.col("query_id")), 1, k)
    return (
        asked.withColumnRenamed("vec_id", "query_id").join(lists, "same").where("vector = of")
        .select("query_id", F.posexplode(others).alias("at", "near"))
        .select("query_id", (F.col("at") + 1).alias("rank"), "near.vec_id", "near.score")
    )


def in_blocks(index: DataFrame, routed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each leaf's vectors and queries in groups of bounded size, where every vector meets every query once."""
    blocks = lambda rows, size, name: rows.groupBy("leaf").agg(F.ceil(F.count("*") / size).cast("int").alias(name))
    sizes = blocks(index, BLOCK, "blocks").join(blocks(routed, QUERY_BLOCK, "query_blocks"), "leaf")
    one = lambda key, n: F.pmod(F.xxhash64(key), n).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    return (
        index.join(sizes, "leaf").select("leaf", one("vec_id", "blocks").alias("block"), each("query_blocks").alias("query_block"), "vec_id", "vector"),
        routed.join(sizes, "leaf").select("leaf", each("blocks").alias("block"), one("query", "query_blocks").alias("query_block"), "query", "vector"),
    )


def calibrated(tree: Tree, index: DataFrame, tests: pd.DataFrame, k: int, recall: float) -> int:
    """How many leaves to visit so that the test queries find the wanted share of their neighbours."""
    if not len(tests):
        return 1
    asked = matrix(tests.vector)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                ids, scores = batch.vec_id.to_numpy(), asked @ matrix(batch.vector).T
                for test, row in enumerate(scores):
                    kept = best(row, ids, k)
                    yield pd.DataFrame({"test": test, "vec_id": ids[kept], "leaf": batch.leaf.to_numpy()[kept], "score": row[kept]})

    near = Window.partitionBy("test").orderBy(F.desc("score"), "vec_id")
    true = index.select("vec_id", "vector", "leaf").mapInPandas(scan, "test int, vec_id long, leaf long, score double")
    true = true.withColumn("place", F.row_number().over(near)).where(F.col("place") <= k).toPandas()
    order = [{leaf: n for n, leaf in enumerate(tree.visits(query, tree.leaves))} for query in asked]
    depth = np.sort([order[test][leaf] for test, leaf in zip(true.test, true.leaf)])
    return int(depth[min(len(depth) - 1, int(np.ceil(recall * len(depth))))]) + 1


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_neighbours(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
