"""Exact search for the vectors with the highest inner products, by blocks with known maxima.

Vectors are ordered by their strongest components and cut into blocks. A block knows the greatest and
least value of every component among its vectors, which bounds the score that a query can reach in it.
Each query visits blocks from the highest bound down and scores all vectors of a block at once, until
no bound is left that could beat its worst result so far.

To spread the work, blocks are dealt to spans and queries to packs; a task searches one span for one
pack. Spans are searched in few waves, each twice as large as the one before, and every wave starts from
the results of the earlier ones, so that later spans return only what improves them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.graph import stored
from tillroll.llm.vectors import is_vector, size_of, whole_numbers

SCALE = 64
#: Vectors of a block, of a span and queries of a pack, at most about.
BLOCK, SPAN, PACK = 128, 1 << 17, 1 << 15
#: Packs are not made smaller than this to occupy more cores.
SMALL_PACK = 512
#: Queries searched side by side, and results gathered before they are ranked.
TILE, GATHERED = 1024, 1 << 21


class Best:
    """The ``k`` best results of each query: highest score first, then smallest id."""

    def __init__(self, score: np.ndarray, ids: np.ndarray, k: int):
        """Start with ``k`` results as good as the given one, which a real result has to beat."""
        self.k, self.score, self.ids = k, np.repeat(score[:, None], k, 1), np.repeat(ids[:, None], k, 1)

    def add(self, row: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        touched = np.unique(row)
        row = np.r_[np.repeat(touched, self.k), row]
        score, ids = np.r_[self.score[touched].ravel(), score], np.r_[self.ids[touched].ravel(), ids]
        order = np.lexsort((ids, -score, row))
        first = np.searchsorted(row[order], touched)
        kept = order[(first[:, None] + np.arange(self.k)).ravel()]
        self.score[touched], self.ids[touched] = score[kept].reshape(-1, self.k), ids[kept].reshape(-1, self.k)


class Blocks:
    """Vectors in blocks of neighbours, with the extremes of each component in every block."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.vectors, self.ids = vectors, ids
        self.first = np.arange(0, len(ids), BLOCK)
        self.most = np.maximum.reduceat(vectors, self.first).T
        self.least = np.minimum.reduceat(vectors, self.first).T
        self.least_id = np.minimum.reduceat(ids, self.first)

    def search(self, queries: np.ndarray, own: np.ndarray, best: Best) -> None:
        """Improve the results of the queries, whose ``own`` ids are no results."""
        bound = np.maximum(queries, 0) @ self.most + np.minimum(queries, 0) @ self.least
        order = np.argsort(-bound, axis=1, kind="stable")
        begin, end = 0, 1
        while begin < len(self.first):
            # The next blocks of every query, one after the other, each with all queries that reach it.
            block = order[:, begin:end].ravel()
            query = np.repeat(np.arange(len(queries)), order[:, begin:end].shape[1])
            open_ = bound[query, block] >= self._needed(best, query, block)
            if not open_.any():
                return
            block, query = block[open_], query[open_]
            by_block = np.argsort(block, kind="stable")
            block, query = block[by_block], query[by_block]
            cuts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
            found, n = [], 0
            for i, j in zip(cuts, np.r_[cuts[1:], len(block)]):
                b, rows = block[i], query[i:j]
                ids = self.ids[self.first[b]:self.first[b] + BLOCK]
                score = queries[rows] @ self.vectors[self.first[b]:self.first[b] + BLOCK].T
                r, c = np.nonzero(score >= self._needed(best, rows, b)[:, None])
                other = own[rows[r]] != ids[c]
                r, c = r[other], c[other]
                found.append((rows[r], score[r, c].astype(float), ids[c]))
                n += len(r)
                if n > GATHERED:
                    best.add(*map(np.concatenate, zip(*found)))
                    found, n = [], 0
            if n:
                best.add(*map(np.concatenate, zip(*found)))
            begin, end = end, 8 * end

    def _needed(self, best: Best, query: np.ndarray, block: np.ndarray) -> np.ndarray:
        """The least score that makes a result: on a tie with the worst one, only a smaller id does."""
        return best.score[query, -1] + (self.least_id[block] > best.ids[query, -1])


def _search(k: int, width: int):
    def run(span: pa.Table, pack: pa.Table) -> pa.Table:
        out = []
        if len(span) and len(pack):
            vectors, queries = (whole_numbers(v, SCALE, width) for v in (span["vector"], pack["query"]))
            # Single precision is exact up to 2**24 and twice as fast.
            if width * np.abs(vectors).max(initial=0) * np.abs(queries).max(initial=0) < 1 << 24:
                vectors, queries = vectors.astype(np.float32), queries.astype(np.float32)
            ids = span["vec_id"].to_numpy()
            order = np.lexsort((ids, span["place"].to_numpy()))
            blocks, own = Blocks(vectors[order], ids[order]), pack["query_id"].to_numpy()
            floor, floor_id = pack["floor"].to_numpy(), pack["floor_id"].to_numpy()
            for i in range(0, len(pack), TILE):
                tile = slice(i, i + TILE)
                best = Best(floor[tile], floor_id[tile], k)
                blocks.search(queries[tile], own[tile], best)
                row, place = np.nonzero((best.score != floor[tile, None]) | (best.ids != floor_id[tile, None]))
                out.append((own[tile][row], best.ids[row, place], best.score[row, place].astype(np.int64)))
        query, ids, score = map(np.concatenate, zip(*out)) if out else [np.zeros(0, np.int64)] * 3
        return pa.table({"query_id": query, "vec_id": ids, "score": score})

    return run


def _place(vector) -> object:
    """Where a vector comes in the order of the index: by its greatest and its least component."""
    return F.array_position(vector, F.array_max(vector)) * 4096 + F.array_position(vector, F.array_min(vector))


def find_top(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query, exactly.

    ``vectors`` has columns vec_id and vector, ``queries`` query_id and vector. Components count as the
    floor of 64 times their value. Returns query_id, rank (from 1), vec_id and score; ties go to the
    smaller vec_id, and a query never finds the vector of its own id. There are fewer than ``k`` rows
    for a query if there are fewer other vectors. Rows take no part if they have no id, or if the
    vector is null or has a null or non-finite component. Missing components at the end count as 0.
    Repeated query ids are one query. Scores are exact up to 2**53.
    """
    usable = is_vector(F.col("vector"))
    vectors = vectors.where(usable & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), "vector")
    queries = (queries.where(usable & F.col("query_id").isNotNull())
               .select(F.col("query_id").cast("long"), F.col("vector").alias("query")).dropDuplicates(["query_id"]))
    n, width = size_of(vectors, "vector")
    n_queries, query_width = size_of(queries, "query")
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    spans = -(-n // SPAN)
    packs = max(1, -(-n_queries // PACK), min(-(-n_queries // SMALL_PACK), -(-cores // max(spans, 1))))

    # Range partitions of the order are the spans; stored, so that a lost executor can't deal them anew.
    index = vectors.withColumn("place", _place(F.col("vector")))
    if spans > 1:
        index = index.repartitionByRange(spans, "place", "vec_id").withColumn("span", F.spark_partition_id())
        index = stored(index, "vectors")
        spans = index.agg(F.max("span")).first()[0] + 1
    else:
        index = index.withColumn("span", F.lit(0))
    queries = queries.withColumn("pack", F.pmod(F.xxhash64("query_id"), F.lit(packs)).cast("int"))
    results = "query_id long, vec_id long, score long"
    best = vectors.sparkSession.createDataFrame([], results + ", rank int")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    begin, end = 0, 1
    while begin < spans:
        end = min(end, spans)
        worst = (best.groupBy("query_id").agg(F.count("*").alias("n"), F.max(F.struct(-F.col("score"), "vec_id")).alias("w"))
                 .where(F.col("n") == k).select(F.col("query_id").alias("_q"), "w"))
        floors = {"floor": F.coalesce(-F.col("w.col1").cast("double"), F.lit(float("-inf"))),
                  "floor_id": F.coalesce("w.vec_id", F.lit(2**63 - 1))}
        asked = (queries.join(worst, F.col("query_id") == F.col("_q"), "left").withColumns(floors).drop("_q", "w")
                 .withColumn("span", F.explode(F.sequence(F.lit(begin), F.lit(end - 1)))))
        searched = (index.where(F.col("span").between(begin, end - 1))
                    .withColumn("pack", F.explode(F.sequence(F.lit(0), F.lit(packs - 1))))
                    .groupBy("span", "pack").cogroup(asked.groupBy("span", "pack"))
                    .applyInArrow(_search(k, max(width, query_width)), results))
        best = (best.drop("rank").union(searched)
                .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k))
        begin, end = end, 2 * end + 1
        if begin < spans:
            best = stored(best, "best")
    return best.select("query_id", "rank", "vec_id", "score")
