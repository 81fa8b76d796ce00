"""Exact nearest vectors by inner product, selected by histograms.

Every query is scored against every vector. Instead of sorting scores, each
task counts them in the bins of a histogram per query. The summed histograms
tell which bin holds the k-th highest score; the next round divides that bin,
until it is one value wide. A last pass keeps what reaches that value.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries scored together, about; their vectors and histograms fit a task's memory.
BLOCK = 1024
BINS = 2048
#: Sums of products below this are exact in 64-bit floats.
_EXACT = float(1 << 53)


def _whole_vectors(batch: pa.RecordBatch, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and integer components of a batch's vectors of one dimension."""
    lists = batch.column("vector")
    own = np.flatnonzero(lists.value_lengths().to_numpy(zero_copy_only=False) == dimension)
    lists = lists.take(pa.array(own))
    return batch.column("vec_id").to_numpy()[own], lists.flatten().to_numpy(zero_copy_only=False).reshape(len(own), dimension)


def _scores(batches, queries, dimension: int):
    """For each part of the vectors: their ids and scores, and which pairs count (not a query with itself)."""
    ids, vectors = queries
    for batch in batches:
        other, rows = _whole_vectors(batch, dimension)
        for at in range(0, len(other), 1024):
            part = rows[at : at + 1024]
            yield other[at : at + 1024], (part @ vectors.T), other[at : at + 1024, None] != ids[None, :]


def _histograms(queries, dimension: int, low: np.ndarray, width: int, k: int):
    """The highest bins of each query, as far down as k scores reach: lower ones can't hold the k-th."""

    def run(batches):
        counts = np.zeros((len(low), BINS), np.int64)
        for _, scores, valid in _scores(batches, queries.value, dimension):
            place = np.floor_divide(scores - low, width)
            row, column = np.nonzero(valid & (place >= 0) & (place < BINS))
            counts += np.bincount(column * BINS + place[row, column].astype(np.int64), minlength=counts.size).reshape(counts.shape)
        above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
        query, bins = np.nonzero((counts > 0) & (above < k))
        yield pa.RecordBatch.from_pydict({"query": query.astype(np.int32), "bin": bins.astype(np.int32), "n": counts[query, bins]})

    return run


def _best(queries, dimension: int, least: np.ndarray, k: int):
    """Of each query's scores that reach ``least``, the k best of a task."""

    def run(batches):
        query, vec, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        for ids, scores, valid in _scores(batches, queries.value, dimension):
            row, column = np.nonzero(valid & (scores >= least))
            query, vec, score = np.r_[query, column], np.r_[vec, ids[row]], np.r_[score, scores[row, column]]
            order = np.lexsort((vec, -score, query))
            query, vec, score = query[order], vec[order], score[order]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            query, vec, score = query[rank < k], vec[rank < k], score[rank < k]
        yield pa.RecordBatch.from_pydict({"query_id": queries.value[0][query], "query": query.astype(np.int32), "vec_id": vec, "score": score.astype(np.int64)})

    return run


def nearest_vectors(embeddings: DataFrame, k: int = 10, every: int = 100, scale: int = 1024) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries are the rows whose ``vec_id`` divides by ``every``; they are scored
    against all rows with another ``vec_id`` and as many components. Components
    count as floor(scale * x), so scores are exact integers; ties go to the
    smaller vec_id. Rows without an id, without a vector, or with a NULL or
    non-finite component take no part. A query row that is repeated is
    answered each time. Scores beyond 2**53 are refused.

    Queries are taken in blocks by hash; each block is a few passes over the
    vectors. A task returns at most k rows for each query, so ties in any
    number don't pile up.
    """
    spark = embeddings.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(finite)
    vectors = usable.select(F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    asked = vectors.where(F.col("vec_id") % every == 0)
    longest = {r.d: r.norm for r in vectors.groupBy(F.size("vector").alias("d")).agg(F.max(norm).alias("norm")).collect()}
    found = spark.createDataFrame([], "query_id long, query int, vec_id long, score long, block string")
    for dimension, n in sorted((r.d, r["count"]) for r in asked.groupBy(F.size("vector").alias("d")).count().collect()):
        if not dimension:
            continue
        blocks = math.ceil(n / BLOCK)
        for block in range(blocks):
            own = asked.where((F.size("vector") == dimension) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).orderBy("vec_id").toArrow()
            if not own.num_rows:
                continue
            ids, rows = _whole_vectors(own.combine_chunks().to_batches()[0], dimension)
            queries = spark.sparkContext.broadcast((ids, rows))
            reach = np.ceil(np.linalg.norm(rows, axis=1) * longest[dimension]) + 1
            if reach.max() >= _EXACT:
                raise ValueError("scores are too large to be exact")
            least = _kth_scores(vectors, queries, dimension, reach, k)
            part = vectors.mapInArrow(_best(queries, dimension, least, k), "query_id long, query int, vec_id long, score long")
            found = found.unionByName(part.withColumn("block", F.lit(f"{dimension}-{block}")))
    best = Window.partitionBy("block", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _kth_scores(vectors: DataFrame, queries, dimension: int, reach: np.ndarray, k: int) -> np.ndarray:
    """The k-th highest score of each query of a block, or a bound below all if it has fewer."""
    low, above = -reach, np.zeros(len(reach), np.int64)
    width = 1
    while width * BINS < 2 * reach.max() + 1:
        width *= BINS
    fewer = np.zeros(len(reach), bool)
    while width:
        counts = vectors.mapInArrow(_histograms(queries, dimension, low, width, k), "query int, bin int, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("query").orderBy(F.desc("bin"))
        wanted = _still_wanted(vectors, k - above)
        cut = counts.withColumn("until", F.sum("n").over(down)).join(F.broadcast(wanted), "query").where("until >= wanted and until - n < wanted").select("query", "bin", (F.col("until") - F.col("n")).alias("higher")).toPandas()
        hit = np.zeros(len(reach), bool)
        hit[cut["query"]] = True
        fewer |= ~hit
        low = low.copy()
        low[cut["query"]] += cut["bin"].to_numpy() * float(width)
        above[cut["query"]] += cut["higher"].to_numpy()
        width = width // BINS
    return np.where(fewer, -reach, low)


def _still_wanted(like: DataFrame, wanted: np.ndarray) -> DataFrame:
    """How many scores from the top each query of a block still needs."""
    return like.sparkSession.createDataFrame(list(enumerate(wanted.tolist())), "query int, wanted long")
