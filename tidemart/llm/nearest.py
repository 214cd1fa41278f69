"""Approximate nearest neighbours by inner product, searched in a tree of k-means clusters.

The tree is fitted on a bounded sample, and every vector is filed under one leaf.
A query opens leaves best bin first. How many it opens is calibrated: for a sample
of queries the true neighbours are found by comparing all vectors, and the search
is widened until the leaves opened hold the wanted share of them.

The nearest leaves are searched first. The others then return only what beats the
worst of the neighbours found there, so that results grow with the queries and not
with the leaves opened.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.llm.cluster_tree import ClusterTree
from tidemart.llm.storage import read_table, stage

NEIGHBOURS = 20
QUERY_EVERY = 20
FIRST_LEAVES = 4
_SCORES = 1 << 22


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Columns ``vec_id, embedding`` of the rows that can take part, one per id.

    Rows without id and vectors that are null, zero or hold null or non-finite
    components are left out. Of different vectors under one id the smallest counts.
    """
    finite = F.forall("embedding", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    return (
        vectors.where("vec_id is not null").where(finite).where(F.exists("embedding", lambda v: v != 0))
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


def _matrix(column: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones end in zeros."""
    lengths = pc.list_value_length(column).to_numpy()
    rows = np.zeros((len(lengths), dims))
    rows[np.arange(dims) < lengths[:, None]] = pc.list_flatten(column).to_numpy()
    return rows


def best_pairs(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query rows, vector rows and inner products of each query's ``k`` best, ties to the smaller id."""
    found = []
    step = max(1, _SCORES // max(1, len(ids)))
    longest = np.sqrt((vectors**2).sum(axis=1).max(initial=0))
    for at in range(0, len(queries), step):
        part = queries[at : at + step]
        rough = part @ vectors.T
        if len(ids) > k:
            # Matrix products round by position, so what lies within rounding of the last place stays in.
            last = np.partition(rough, -k, axis=1)[:, -k]
            q, v = np.nonzero(rough >= (last - 1e-12 * longest * np.sqrt((part**2).sum(axis=1)))[:, None])
        else:
            q, v = np.nonzero(np.ones(rough.shape, bool))
        score = (part[q] * vectors[v]).sum(axis=1)
        order = np.lexsort((ids[v], -score, q))
        q, v, score = q[order], v[order], score[order]
        kept = np.arange(len(q)) - np.searchsorted(q, q) < k
        found.append((q[kept] + at, v[kept], score[kept]))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 2 + (np.zeros(0),)


def _first(rows: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` best rows of each ``key`` with their ``rank``."""
    order = Window.partitionBy(key).orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _drawn(rows: DataFrame, about: int, total: int) -> DataFrame:
    """About ``about`` of ``total`` rows, the same ones on every run."""
    share = min(1 << 20, int(about / max(total, 1) * (1 << 20)) + 1)
    return rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < share)


def _leaves_needed(
    filed: DataFrame, sample: pa.Table, tree: ClusterTree, dims: int, k: int, recall: float
) -> int:
    """Leaves to open so that those hold the share ``recall`` of the sampled queries' true neighbours."""
    queries = _matrix(sample["embedding"], dims)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            q, v, score = best_pairs(queries, _matrix(batch["embedding"], dims), ids, k)
            columns = [q, ids[v], batch["leaf"].to_numpy()[v], score]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query", "vec_id", "leaf", "score"])

    true = _first(filed.mapInArrow(compare, "query long, vec_id long, leaf long, score double"), "query", k).toPandas()
    places = [{leaf: i for i, leaf in enumerate(tree.leaves_by_nearness(q), 1)} for q in queries]
    needed = sorted(places[q][leaf] for q, leaf in zip(true["query"], true["leaf"]))
    return needed[min(len(needed) - 1, int(recall * len(needed)))] if needed else 1


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = NEIGHBOURS,
    recall: float = 0.97,
    sample: int = 50_000,
    calibration_queries: int = 256,
    leaf_rows: int | None = None,
    block_rows: int = 4096,
) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query, itself left out.

    Both tables have ``vec_id, embedding``; see :func:`usable_vectors` for the rows
    that take part. Returns ``query_id, rank, vec_id, score``, ties to the smaller
    id. The tree is fitted on about ``sample`` vectors and calibrated on about
    ``calibration_queries`` queries. Equal vectors are searched once, and of those
    only the ``k + 1`` smallest ids can be among the nearest. Leaves hold about
    ``leaf_rows`` vectors, by default four times the square root of their number;
    those of more than ``block_rows`` are searched in blocks by several tasks.
    """
    spark = vectors.sparkSession
    rows = stage(usable_vectors(vectors), "vectors")
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double")))
    total, dims, longest = rows.agg(F.count("*"), F.max(F.size("embedding")), F.max(norm)).first()
    dims, leaf_rows = dims or 1, leaf_rows or int(4 * total**0.5)
    drawn = _matrix(_drawn(rows, sample, total).orderBy("vec_id").toArrow()["embedding"], dims)
    tree = ClusterTree.build(drawn, longest or 1.0, max(8, leaf_rows * len(drawn) // max(total, 1)))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = pa.array(tree.leaf_of(_matrix(batch["embedding"], dims)))
            yield pa.RecordBatch.from_arrays([*batch.columns, leaves], names=["vec_id", "embedding", "leaf"])

    kind = rows.schema["embedding"].dataType.simpleString()
    twin = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    candidates = rows.withColumn("twin", twin).where(F.col("twin") <= k + 1).drop("twin")
    filed = stage(candidates.mapInArrow(file, f"vec_id long, embedding {kind}, leaf long"), "filed-vectors")

    asked = stage(usable_vectors(queries), "queries")
    points = stage(asked.groupBy("embedding").agg(F.min("vec_id").alias("vec_id")), "query-points")
    probes = _drawn(points, calibration_queries, points.count()).orderBy("vec_id").toArrow()
    opened = _leaves_needed(filed, probes, tree, dims, k, recall)
    sizes = {leaf: n for leaf, n in filed.groupBy("leaf").count().collect()}

    def visits(rest: bool):
        """Queries with the leaves they open: the first few, or all others up to the calibrated number."""

        def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row, leaves = [], []
                for i, query in enumerate(_matrix(batch["embedding"], dims)):
                    held = 0
                    for n, leaf in enumerate(tree.leaves_by_nearness(query)):
                        first = n < FIRST_LEAVES or held <= k
                        if not first and (n >= opened or not rest):
                            break
                        held += sizes.get(leaf, 0)
                        if first != rest:
                            row.append(i)
                            leaves.append(leaf)
                at = pa.array(row, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [*(column.take(at) for column in batch.columns), pa.array(leaves, pa.int64())],
                    names=["point", "embedding", "least", "leaf"],
                )

        return visit

    def search(block: pa.Table, visits: pa.Table) -> pa.Table:
        ids, point, least = (t[c].to_numpy() for t, c in ((block, "vec_id"), (visits, "point"), (visits, "least")))
        q, v, score = best_pairs(_matrix(visits["embedding"], dims), _matrix(block["embedding"], dims), ids, k + 1)
        q, v, score = (found[score >= least[q]] for found in (q, v, score))
        return pa.table({"point": point[q], "vec_id": ids[v], "score": score})

    def with_parts(leaves: DataFrame) -> DataFrame:
        parts = [(leaf, -(-n // block_rows)) for leaf, n in sizes.items()]
        return leaves.join(F.broadcast(spark.createDataFrame(parts, "leaf long, parts int")), "leaf")

    blocks = with_parts(filed).withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))

    def searched(asking: DataFrame, rest: bool) -> DataFrame:
        dealt = asking.mapInArrow(visits(rest), f"point long, embedding {kind}, least double, leaf long")
        dealt = with_parts(dealt).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        found = blocks.groupBy("leaf", "part").cogroup(dealt.groupBy("leaf", "part"))
        return found.applyInArrow(search, "point long, vec_id long, score double")

    asking = points.select(F.col("vec_id").alias("point"), "embedding", F.lit(float("-inf")).alias("least"))
    near = stage(_first(searched(asking, rest=False), "point", k + 1).drop("rank"), "near-vectors")
    worst = near.groupBy("point").agg(F.when(F.count("*") > k, F.min("score")).alias("worst"))
    asking = asking.join(worst, "point", "left").select("point", "embedding", F.coalesce("worst", "least").alias("least"))
    best = _first(near.unionByName(searched(asking, rest=True)), "point", k + 1).drop("rank")
    named = asked.join(points.withColumnRenamed("vec_id", "point"), "embedding")
    pairs = named.select(F.col("vec_id").alias("query_id"), "point").join(best, "point").where("vec_id <> query_id")
    return _first(pairs, "query_id", k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nearest neighbours of every vector whose id is divisible by ``QUERY_EVERY``."""
    vectors = read_table(spark, source_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
