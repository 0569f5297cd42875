"""Nearest neighbours by inner product: a block matrix join over int8 vectors.

Queries and candidates are dealt to blocks, and every query block meets every candidate
block in one tile. A tile multiplies the vectors as 8-bit integers, which gives each product up
to a known rounding error. Candidates whose highest possible product is below a
query's k-th best lowest possible one are out; only the rest are multiplied in
double precision. Heaps then merge the tiles' lists. The result is exact.
"""

from __future__ import annotations

from heapq import nsmallest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 8192
STRIPE = 256
MERGED_ROWS = 200_000


def quantise(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows as whole numbers from -127 to 127, their step, the length of the rounded rows and of the rounding error."""
    step = np.abs(x).max(axis=1) / 127
    whole = np.rint(x / step[:, None])
    rounded = whole * step[:, None]
    return whole.astype(np.int8), step, np.linalg.norm(rounded, axis=1), np.linalg.norm(x - rounded, axis=1)


def tile_nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> list[tuple[int, int, float]]:
    """Each query's ``k`` nearest among the vectors of a tile, its own id excepted: (query, id, product)."""
    out: list = []
    exact = np.float32 if queries.shape[1] * 127**2 < 2**24 else np.float64
    cells, step, length, error = quantise(vectors)
    cells = cells.astype(exact)
    for start in range(0, len(queries), STRIPE):
        q, own = queries[start: start + STRIPE], query_ids[start: start + STRIPE]
        q_cells, q_step, q_length, q_error = quantise(q)
        product = (q_cells.astype(exact) @ cells.T) * q_step[:, None] * step
        slack = np.outer(q_length + q_error, error) + np.outer(q_error, length)
        slack += 1e-6 * np.outer(q_length + q_error, length + error)
        low = np.where(own[:, None] == ids, -np.inf, product - slack)
        bar = np.partition(low, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(q), -np.inf)
        rows, columns = np.nonzero((product + slack >= bar[:, None]) & (own[:, None] != ids))
        score = np.concatenate([np.einsum("ij,ij->i", q[rows[i: i + 65536]], vectors[columns[i: i + 65536]])
                                for i in range(0, len(rows), 65536)] or [np.empty(0)])
        order = np.lexsort((ids[columns], -score, rows))
        rows, columns, score = rows[order], columns[order], score[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        best = place < k
        out += zip(own[rows[best]].tolist(), ids[columns[best]].tolist(), score[best].tolist())
    return out


def nearest(vectors: DataFrame, is_query: str, k: int = 20, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query row: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``is_query`` is a SQL condition that marks the query rows. Candidates are all other rows;
    ties go to the smaller id. Rows without id, and vectors that are null, zero or hold null or
    non-finite components, take no part. Vectors of different lengths never meet. A row
    repeated with the same id and vector counts once. Of equal vectors only the k + 1 with the
    smallest ids can ever be listed, so the others are left out as candidates beforehand.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                             F.expr(is_query).alias("is_query"))
              .where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)))
    place = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    candidates = usable.withColumn("place", place).where(F.col("place") <= k + 1).select("id", "vector").distinct()
    queries = usable.where("is_query").select("id", "vector").distinct()
    n, n_queries = usable.agg(F.count("*"), F.count_if("is_query")).first()
    down, across = max(1, -(-n_queries // QUERY_BLOCK)), max(1, -(-n // CANDIDATE_BLOCK))

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int, kind: bool) -> DataFrame:
        return rows.select("id", "vector", F.size("vector").alias("length"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other), F.lit(kind).alias("is_query"))

    tiles = dealt(queries, "row", down, "column", across, True).unionByName(dealt(candidates, "column", across, "row", down, False))

    def join(tile: pa.Table) -> pa.Table:
        width = tile["length"][0].as_py()
        matrix = tile["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        ids, asks = tile["id"].to_numpy(), tile["is_query"].to_numpy()
        found = tile_nearest(ids[asks], matrix[asks], ids[~asks], matrix[~asks], k) if asks.any() and not asks.all() else []
        return pa.table({name: pa.array([f[i] for f in found], kind)
                         for i, (name, kind) in enumerate((("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())))})

    def merge(part: pa.Table) -> pa.Table:
        lists: dict[int, list] = {}
        for query, other, score in zip(*(part[c].to_pylist() for c in ("query_id", "vec_id", "score"))):
            lists.setdefault(query, []).append((-score, other))
        rows = [(query, rank, other, -score) for query, found in lists.items()
                for rank, (score, other) in enumerate(nsmallest(k, found), 1)]
        kinds = {"query_id": pa.int64(), "rank": pa.int32(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.table({name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(kinds.items())})

    parts = max(1, -(-n_queries * across * k // MERGED_ROWS))
    return (tiles.groupBy("row", "column", "length").applyInArrow(join, "query_id long, vec_id long, score double")
            .withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(parts)))
            .groupBy("part").applyInArrow(merge, "query_id long, rank int, vec_id long, score double"))
