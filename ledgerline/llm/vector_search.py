"""Exact search for the vectors with the largest inner products.

Vectors are stored column-wise: one row per dimension. Scores build up one
block of dimensions at a time. What the remaining dimensions can still add is
bounded by the product of the remaining lengths; candidates that cannot reach a
query's current k-th score are dropped, and the next block only touches the
survivors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RESULT = "query_id long, vec_id long, score long"
BLOCK = 16
# Candidates searched at once. Each part starts from the k-th scores that the parts before it have set.
PART = 2048


def best_matches(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[np.ndarray]:
    """For each query, the rows of its k best vectors. ``ids`` must ascend; ties go to the smaller id."""
    columns, dims = np.ascontiguousarray(vectors.T), vectors.shape[1]
    edges = list(range(0, dims, BLOCK)) or [0]
    # Lengths of what is left from each block on, rounded up.
    left = lambda m: np.stack([np.sqrt((m[:, e:] ** 2).sum(axis=1)) for e in [*edges[1:], dims]]) * (1 + 1e-9)
    vectors_left, queries_left = left(vectors), left(queries)
    found = []
    for row, query in enumerate(queries):
        rows, scores = np.empty(0, np.int64), np.empty(0)
        for start in range(0, len(ids), PART):
            alive = np.arange(start, min(start + PART, len(ids)))
            alive = alive[ids[alive] != query_ids[row]]
            floor = scores.min() if len(scores) == k else -np.inf
            partial = np.zeros(len(alive))
            for block, low in enumerate(edges):
                high = min(low + BLOCK, dims)
                here = columns[low:high, start : start + PART] if len(alive) == PART else columns[low:high][:, alive]
                partial = partial + query[low:high] @ here
                slack = queries_left[block, row] * vectors_left[block, alive]
                if len(alive) > k:
                    floor = max(floor, np.partition(partial - slack, -k)[-k])
                # A later vector needs more than the k-th score if earlier ones already hold k places.
                keep = partial + slack > floor if len(scores) == k and floor == scores.min() else partial + slack >= floor
                alive, partial = alive[keep], partial[keep]
                if not len(alive):
                    break
            rows, scores = np.concatenate([rows, alive]), np.concatenate([scores, partial])
            best = np.lexsort((ids[rows], -scores))[:k]
            rows, scores = rows[best], scores[best]
        found.append(rows)
    return found


def _matrix(table: pa.Table, dims: int) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, dims).astype(np.float64)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, query_block: int = 1024, vector_block: int = 8192) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's k largest inner products.

    Both tables have ``vec_id`` and ``vector`` (whole numbers). A query is not
    compared with its own vec_id, nor with vectors of another length; ties go to
    the smaller vec_id. Vectors that are null or hold nulls take no part, nor do
    rows without a vec_id. Fewer than k candidates are all returned. Scores are
    exact below 2**53. Repeated queries are answered once; repeated vectors are
    candidates each.

    Queries and vectors are dealt into blocks, and each pair of blocks is one
    group, so no task holds more than two blocks.
    """
    def usable(rows: DataFrame, parts: int, part: str) -> DataFrame:
        whole = rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
        return whole.select(
            F.col("vec_id").cast("long").alias("vec_id"), "vector", F.size("vector").alias("dims"), F.pmod(F.hash("vec_id"), F.lit(parts)).alias(part)
        )

    queries = queries.select("vec_id", "vector").distinct()
    query_parts, vector_parts = (max(1, -(-rows.count() // size)) for rows, size in ((queries, query_block), (vectors, vector_block)))
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    asked = usable(queries, query_parts, "query_part").withColumn("vector_part", every(vector_parts))
    held = usable(vectors, vector_parts, "vector_part").withColumn("query_part", every(query_parts))
    pair = ["dims", "query_part", "vector_part"]

    def searched(asked: pa.Table, held: pa.Table) -> pa.Table:
        held, names = held.sort_by("vec_id"), ["query_id", "vec_id", "score"]
        if not asked.num_rows or not held.num_rows:
            return pa.table({name: pa.array([], pa.int64()) for name in names})
        dims = asked["dims"][0].as_py()
        wanted, stored, ids, query_ids = _matrix(asked, dims), _matrix(held, dims), held["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        rows = best_matches(wanted, query_ids, stored, ids, k)
        scores = [(stored[found] @ wanted[row]).astype(np.int64) for row, found in enumerate(rows)]
        columns = [np.repeat(query_ids, [len(found) for found in rows]), ids[np.concatenate(rows)], np.concatenate(scores)]
        return pa.table(dict(zip(names, columns)))

    found = asked.groupBy(*pair).cogroup(held.groupBy(*pair)).applyInArrow(searched, RESULT)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
