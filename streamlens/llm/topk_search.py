"""Exact search for the highest inner products, without gathering all scores.

Every query is scored against every vector, in blocks, several times over. The
first passes only count scores: histograms over the whole table narrow down,
step by step, the value of each query's k-th best score. A last pass returns
the vectors that reach it. Ties at that value go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.tables import corpus_table, stored

K = 20
SCALE = 64
BINS = 256
QUERY_BLOCK = 4096  # queries that are broadcast at a time
ROW_BLOCK = 1024  # vectors that are scored at a time


def scaled(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector``: components times 64, rounded down.

    Rows without an id, and vectors that are null, empty or hold a null or
    non-finite component, are left out.
    """
    x = F.transform(vector_col, lambda c: F.floor(c.cast("double") * SCALE).cast("double"))
    finite = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & finite).select(
        F.col(id_col).cast("long").alias("vec_id"), x.alias("vector"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """One vector per row; others than those of the queries' length have no score."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(-1, width)


def _score_blocks(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray):
    """(vector ids, scores by query and vector); a query's own rows score minus infinity."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROW_BLOCK):
            part = batch.slice(start, ROW_BLOCK)
            vec_ids = part.column(0).to_numpy()
            scores = queries @ _matrix(part.column(1), queries.shape[1]).T
            own = np.searchsorted(ids, vec_ids)
            own[own == len(ids)] = 0
            mine = np.flatnonzero(ids[own] == vec_ids)
            scores[own[mine], mine] = -np.inf
            yield vec_ids, scores


def _histograms(batches, block, low, width, k) -> Iterator[pa.RecordBatch]:
    """Score counts by query and bin over all rows of a task, from each query's top bin down to its k-th score.

    Bin 0 is below ``low``, the last one takes all that lies above the range.
    """
    ids, queries = block.value
    low = low.value[:, None]
    width = width.value[:, None]
    counts = np.zeros((len(ids), BINS + 2), np.int64)
    rows = np.arange(len(ids))[:, None] * (BINS + 2)
    for _, scores in _score_blocks(batches, ids, queries):
        bins = np.clip(np.floor((scores - low) / width) + 1, 0, BINS + 1)
        counts += np.bincount((bins.astype(np.int64) + rows).ravel(), minlength=counts.size).reshape(counts.shape)
    above = counts[:, ::-1].cumsum(1)[:, ::-1] - counts  # scores in higher bins
    query, found = np.nonzero((counts > 0) & (above < k))
    yield pa.RecordBatch.from_arrays(
        [pa.array(query, pa.int32()), pa.array(found, pa.int32()), pa.array(counts[query, found])], ["q", "bin", "n"])


def _reaching(batches, block, least, k) -> Iterator[pa.RecordBatch]:
    """For each query, this task's k best rows among those that reach the k-th score."""
    ids, queries = block.value
    least = least.value[:, None]
    kept = [np.empty((3, 0), np.int64)]
    waiting = 0

    def best(parts: list[np.ndarray]) -> np.ndarray:
        all_rows = np.concatenate(parts, axis=1)
        all_rows = all_rows[:, np.lexsort((all_rows[1], -all_rows[2], all_rows[0]))]
        first = np.searchsorted(all_rows[0], all_rows[0])
        return all_rows[:, np.arange(all_rows.shape[1]) - first < k]

    for vec_ids, scores in _score_blocks(batches, ids, queries):
        q, v = np.nonzero((scores >= least) & (scores > -np.inf))
        kept.append(np.stack([q, vec_ids[v], scores[q, v].astype(np.int64)]))
        waiting += len(q)
        if waiting > 1_000_000:
            kept, waiting = [best(kept)], 0
    q, vec_ids, scores = best(kept)
    yield pa.RecordBatch.from_arrays([pa.array(ids[q]), pa.array(vec_ids), pa.array(scores)],
                                     ["query_id", "vec_id", "score"])


def _search_block(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, largest: float, k: int) -> DataFrame:
    sent = vectors.sparkSession.sparkContext.broadcast
    block = sent((ids, queries))
    # No inner product lies outside the product of both lengths.
    bound = np.floor(np.linalg.norm(queries, axis=1) * largest) + 1
    low = -bound
    width = np.maximum(1, np.ceil((2 * bound + 1) / BINS))
    need = np.full(len(ids), k)
    while True:
        counted = vectors.mapInArrow(partial(_histograms, block=block, low=sent(low), width=sent(width), k=k),
                                     "q int, bin int, n long").groupBy("q", "bin").agg(F.sum("n").alias("n"))
        # At most BINS + 2 numbers for each query of the block.
        found = counted.toArrow()
        counts = np.zeros((len(ids), BINS + 2), np.int64)
        counts[found["q"].to_numpy(), found["bin"].to_numpy()] = found["n"].to_numpy()
        reached = counts[:, ::-1].cumsum(1) >= need[:, None]
        at = np.where(reached.any(1), BINS + 1 - reached.argmax(1), 0)
        # Fewer than k scores in all: every one of them is wanted.
        low = np.where(at > 0, low + (at - 1) * width, -np.inf)
        if (width <= 1).all():
            break
        low = np.where(np.isinf(low), -bound, low)
        width = np.maximum(1, np.ceil(width / BINS))
    return vectors.mapInArrow(partial(_reaching, block=block, least=sent(low), k=k),
                              "query_id long, vec_id long, score long")


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = K, query_block: int = QUERY_BLOCK) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's k best vectors.

    Both tables come from :func:`scaled`. Rows that have the query's id are its own and never
    match it; a repeated query is searched once, by its first vector. A
    repeated vector counts as often as it is there. Vectors of another length than
    the query's have no score. With fewer than k candidates all are returned;
    without queries or vectors the result is empty.
    """
    spark = vectors.sparkSession
    queries = stored(queries.groupBy("vec_id").agg(F.min("vector").alias("vector")), "queries")
    results = []
    for size in [r[0] for r in queries.select(F.size("vector")).distinct().orderBy(F.size("vector")).collect()]:
        same = vectors.where(F.size("vector") == size)
        largest = same.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))).first()[0]
        if largest is None:
            continue
        asked = queries.where(F.size("vector") == size)
        blocks = -(-asked.count() // query_block)
        for i in range(blocks):
            block = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i).orderBy("vec_id").toArrow()
            if block.num_rows:
                results.append(_search_block(same, block["vec_id"].to_numpy(),
                                             _matrix(block["vector"].combine_chunks(), size), largest, k))
    if not results:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    found = results[0]
    for more in results[1:]:
        found = found.unionAll(more)
    rank = F.expr("row_number() over (partition by query_id order by score desc, vec_id)")
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth vector id, the 20 other vectors with the highest inner product."""
    vectors = scaled(corpus_table(spark, tables_dir, "embeddings", "vec_id", "embedding"))
    return exact_top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0))
