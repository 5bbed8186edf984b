"""Exact top-k search by inner product, with bounds from segment statistics.

Vectors are cut into segments. From the mean and deviation of each segment follows a
lower bound of the distance between two vectors, and with their norms an upper bound of
the inner product. Bounds are taken at few, then at more segments; exact products are
only computed for candidates whose bound still reaches a query's k-th best score.

Queries are taken in blocks of at most ``QUERY_BLOCK``, each sent to all tasks and held
against every vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.storage import stage

QUERY_BLOCK = 8192
ROWS_AT_ONCE = 2048
QUERIES_AT_ONCE = 512
RESOLUTIONS = (8, 2)


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Square root of the length times mean and deviation of every segment of ``length`` components.

    The inner product of two vectors' statistics bounds the inner product of the vectors
    from above; it equals half their squared norms less half the distance's lower bound.
    """
    pad = -vectors.shape[1] % length
    parts = np.pad(vectors, ((0, 0), (0, pad))).reshape(len(vectors), -1, length)
    mean = parts.mean(axis=2)
    deviation = np.sqrt(np.maximum((parts ** 2).mean(axis=2) - mean ** 2, 0))
    return np.sqrt(length) * np.hstack([mean, deviation])


def _matrix(ids: pa.Array, vectors: pa.Array, scale: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Scaled whole-number vectors by their dimension; unusable rows are left out."""
    lists = vectors.to_pylist() if vectors.null_count or vectors.flatten().null_count else None
    if lists is not None:
        usable = [i for i, v in enumerate(lists) if v is not None and None not in v]
        ids, vectors = ids.take(pa.array(usable, pa.int64())), vectors.take(pa.array(usable, pa.int64()))
    ids, sizes = ids.to_numpy(zero_copy_only=False), vectors.value_lengths().to_numpy(zero_copy_only=False)
    values, ends = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64), np.cumsum(sizes)
    out = {}
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        matrix = values[(ends[rows] - size)[:, None] + np.arange(size)]
        finite = np.isfinite(matrix).all(axis=1)
        out[int(size)] = ids[rows][finite], np.floor(scale * matrix[finite])
    return out


def _keep_best(best: tuple, ids: np.ndarray, scores: np.ndarray, query: np.ndarray, k: int) -> None:
    """Merge new (query, id, score) triples into the k best ids and scores of each query."""
    best_ids, best_scores = best
    touched = np.unique(query)
    order = np.argsort(query, kind="stable")
    cuts = np.searchsorted(query[order], touched)
    for q, part in zip(touched, np.split(order, cuts[1:])):
        all_ids = np.concatenate([best_ids[q], ids[part]])
        all_scores = np.concatenate([best_scores[q], scores[part]])
        top = np.lexsort((all_ids, -all_scores))[:k]
        best_ids[q], best_scores[q] = all_ids[top], all_scores[top]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest whole-number inner products per query.

    ``vectors`` and ``queries`` have columns vec_id and embedding. A component x counts as
    floor(scale * x). A row with the query's own id is no candidate; ties go to the
    smaller vec_id. Vectors that are null, hold a null or non-finite component or have no
    id take no part, and only vectors of equal length are compared. Repeated candidate
    rows count one by one; of queries that repeat an id, the smallest vector is taken.
    """
    spark = vectors.sparkSession
    usable = [F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")]
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    queries = stage(queries.select(*usable).where(F.col("vec_id").isNotNull() & finite)
                    .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    schema = "query_id long, vec_id long, score long"
    blocks = -(-queries.count() // QUERY_BLOCK)
    found, low = spark.createDataFrame([], schema), None
    for _ in range(blocks):
        rest = queries if low is None else queries.where(F.col("vec_id") > low)
        block = rest.orderBy("vec_id").limit(QUERY_BLOCK).toArrow().combine_chunks()
        low = block["vec_id"][-1].as_py()
        sent = spark.sparkContext.broadcast(_matrix(block["vec_id"].combine_chunks(), block["embedding"].combine_chunks(), scale))
        found = found.union(vectors.select(*usable).where("vec_id is not null").mapInArrow(_search(sent, k, scale), schema))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search(sent, k: int, scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, best, levels = sent.value, {}, {}
        for size, (ids, matrix) in queries.items():
            best[size] = ([np.zeros(0, np.int64)] * len(ids), [np.zeros(0)] * len(ids))
            levels[size] = [segment_statistics(matrix, r) for r in RESOLUTIONS]
        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                for size, (ids, matrix) in _matrix(part["vec_id"], part["embedding"], scale).items():
                    if size in queries and len(ids):
                        _scan(queries[size], levels[size], best[size], ids, matrix, k)
        for size, (ids, _) in queries.items():
            counts = [len(x) for x in best[size][0]]
            if sum(counts):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids, counts)), pa.array(np.concatenate(best[size][0])),
                     pa.array(np.concatenate(best[size][1]).astype(np.int64))], ["query_id", "vec_id", "score"])
    return run


def _scan(queries: tuple, levels: list[np.ndarray], best: tuple, ids: np.ndarray, matrix: np.ndarray, k: int) -> None:
    statistics = [segment_statistics(matrix, r) for r in RESOLUTIONS]
    for first in range(0, len(queries[0]), QUERIES_AT_ONCE):
        chunk = slice(first, first + QUERIES_AT_ONCE)
        floor = np.array([s[-1] if len(s) == k else -np.inf for s in best[1][chunk]])
        bound = levels[0][chunk] @ statistics[0].T
        query, candidate = np.nonzero(bound >= (floor - 1e-6 * np.abs(floor) - 1e-3)[:, None])
        for own, theirs in zip(levels[1:], statistics[1:]):
            if len(query) * 8 > bound.size:
                break
            bound_here = np.einsum("ij,ij->i", own[chunk][query], theirs[candidate])
            keep = bound_here >= floor[query] - 1e-6 * np.abs(floor[query]) - 1e-3
            query, candidate = query[keep], candidate[keep]
        if len(query) * 8 > bound.size:
            scores = (queries[1][chunk] @ matrix.T)[query, candidate]
        else:
            scores = np.einsum("ij,ij->i", queries[1][chunk][query], matrix[candidate])
        keep = (scores >= floor[query]) & (queries[0][chunk][query] != ids[candidate])
        _keep_best(best, ids[candidate[keep]], scores[keep], query[keep] + first, k)
