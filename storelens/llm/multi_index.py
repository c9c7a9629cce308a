"""Nearest neighbours with an inverted multi-index.

Vectors are cut in two halves, each quantised to its own centroids, so a cell is a pair of
centroids. A query visits cells in order of summed distance, which a heap yields without
sorting all pairs, until the visited cells hold a given share of the entries. The entries of
those cells are reranked by exact inner product.

A long vector can have a large product with a query far away from it. So the index gives each
entry one more coordinate that brings all entries to the length of the longest, and queries a
zero there and that same length. Between vectors of one length, nearest means largest product.

Entries are packed in blocks by the first centroid and queries are sent to the blocks of the
centroids they visit, so the exact products are matrix products of block by block.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.storage import run_folder, shared_object, ship, stored
from storelens.sources.tables import read_table


def _centroids(rows: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """k-means from evenly spaced rows; a centroid left without rows stays where it is."""
    found = rows[np.linspace(0, len(rows) - 1, min(k, len(rows))).astype(int)].copy()
    for _ in range(rounds):
        nearest = _distances(rows, found).argmin(axis=1)
        for j in np.unique(nearest):
            found[j] = rows[nearest == j].mean(axis=0)
    return found


def _distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.maximum((rows ** 2).sum(axis=1)[:, None] + (centroids ** 2).sum(axis=1) - 2 * rows @ centroids.T, 0)


class MultiIndex:
    """The two codebooks and the number of entries in each cell; `longest` is the length of the longest entry."""

    def __init__(self, sample: np.ndarray, centroids: int, longest: float):
        self.half, self.longest = sample.shape[1] // 2, longest
        sample = self.lifted(sample)
        self.books = _centroids(sample[:, :self.half], centroids), _centroids(sample[:, self.half:], centroids)
        self.cells = np.zeros((len(self.books[0]), len(self.books[1])), np.int64)

    def lifted(self, rows: np.ndarray) -> np.ndarray:
        """Entries with the coordinate that makes them as long as the longest."""
        return np.hstack((rows, np.sqrt(np.maximum(self.longest ** 2 - (rows ** 2).sum(axis=1, keepdims=True), 0))))

    def aimed(self, queries: np.ndarray) -> np.ndarray:
        """Queries at the length of the longest entry, with a zero for the added coordinate."""
        queries = queries * (self.longest / np.linalg.norm(queries, axis=1, keepdims=True))
        return np.hstack((queries, np.zeros((len(queries), 1))))

    def codes(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = self.lifted(rows)
        return (_distances(rows[:, :self.half], self.books[0]).argmin(axis=1),
                _distances(rows[:, self.half:], self.books[1]).argmin(axis=1))

    def visited(self, query: np.ndarray, entries: int) -> np.ndarray:
        """For each first centroid, how many of its cells are visited, nearest second centroid first."""
        query = self.aimed(query[None])
        near = [_distances(query[:, part], book)[0] for part, book in
                zip((slice(None, self.half), slice(self.half, None)), self.books)]
        second, one, two = np.argsort(near[1], kind="stable"), near[0].tolist(), np.sort(near[1]).tolist()
        counts = self.cells[:, second].tolist()
        heap = [(d + two[0], i, 0) for i, d in enumerate(one)]
        heapq.heapify(heap)
        taken, seen = np.zeros(len(one), np.int64), 0
        while heap and seen < entries:
            _, i, j = heap[0]
            seen += counts[i][j]
            taken[i] = j + 1
            if j + 1 < len(two):
                heapq.heapreplace(heap, (one[i] + two[j + 1], i, j + 1))
            else:
                heapq.heappop(heap)
        return taken

    def second_order(self, queries: np.ndarray) -> np.ndarray:
        """For each query, the rank of every second centroid by distance."""
        near = np.stack([_distances(q[None, self.half:], self.books[1])[0] for q in self.aimed(queries)])
        return np.argsort(np.argsort(near, axis=1, kind="stable"), axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack([np.frombuffer(v, np.float64) for v in column.to_pylist()])


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Usable vectors as bytes of doubles, with their number of components and their length."""
    for batch in batches:
        ids, out = [], []
        for key, vector in zip(batch.column("vec_id").to_pylist(), batch.column("embedding").to_pylist()):
            values = np.array([np.nan if v is None else v for v in vector or []], np.float64)
            if len(values) and np.isfinite(values).all() and values.any():
                ids.append(key)
                out.append(values)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([v.tobytes() for v in out], pa.binary()),
             pa.array([len(v) for v in out], pa.int64()), pa.array([np.linalg.norm(v) for v in out], pa.float64())],
            ["vec_id", "vector", "size", "length"])


def _coded(batches: Iterable[pa.RecordBatch], index: MultiIndex) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            first, second = index.codes(_matrix(batch.column("vector")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(first), pa.array(second)],
                                             [*batch.schema.names, "first", "second"])


def _routed(batches: Iterable[pa.RecordBatch], index: MultiIndex, entries: int) -> Iterator[pa.RecordBatch]:
    """One row per query and first centroid with a visited cell."""
    for batch in batches:
        keys, vectors = batch.column("vec_id").to_pylist(), batch.column("vector").to_pylist()
        found = [(k, v, i, n) for k, v in zip(keys, vectors)
                 for i, n in enumerate(index.visited(np.frombuffer(v, np.float64), entries).tolist()) if n]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 4,
                                            (pa.int64(), pa.binary(), pa.int64(), pa.int64()))],
            ["query_id", "query", "first", "cells"])


def _scored(batches: Iterable[pa.RecordBatch], index: MultiIndex, k: int) -> Iterator[pa.RecordBatch]:
    """The k best entries of each block for each query of the joined block."""
    for batch in batches:
        for row in batch.to_pylist():
            queries = np.stack([np.frombuffer(q["query"], np.float64) for q in row["queries"]])
            query_ids = np.array([q["query_id"] for q in row["queries"]])
            cells = np.array([q["cells"] for q in row["queries"]])
            entries = np.stack([np.frombuffer(e["vector"], np.float64) for e in row["entries"]])
            ids, second = (np.array([e[c] for e in row["entries"]]) for c in ("vec_id", "second"))
            scores = np.einsum("qd,ed->qe", queries, entries, optimize=True)
            outside = index.second_order(queries)[:, second] >= cells[:, None]
            scores[outside | (ids == query_ids[:, None])] = -np.inf
            order = np.lexsort((np.broadcast_to(ids, scores.shape), -scores), axis=1)[:, :k]
            best = np.take_along_axis(scores, order, axis=1)
            keep = np.isfinite(best)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(query_ids, keep.sum(axis=1))), pa.array(ids[order][keep]), pa.array(best[keep])],
                ["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, query_every: int = 20, k: int = 20, centroids: int = 64,
                       share: float = 0.6, sample_rows: int = 10_000, block_rows: int = 2048) -> DataFrame:
    """The k vectors of largest inner product for each query: query_id, rank, vec_id, score.

    Queries are the rows whose vec_id is a multiple of `query_every`; every other row is a
    candidate. Vectors that are NULL, zero or hold NULL or non-finite components take no part,
    nor do rows without vec_id or of another length than the most common one. Of rows that
    repeat a vec_id the least vector counts. Ties go to the smaller vec_id.

    The codebooks are fitted on about `sample_rows` rows picked by a hash of vec_id; all rows
    are indexed. A query visits cells until they hold `share` of the entries, and k others at
    least: 0.6 finds about 49 of 50 true neighbours even among vectors without any cluster.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "multi-index")
    ship(__name__)
    rows = vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(
            _packed, "vec_id long, vector binary, size long, length double")
    rows = stored(rows.groupBy("vec_id").agg(F.min(F.struct("vector", "size", "length")).alias("row")).select("vec_id", "row.*"),
                  f"{folder}/rows")
    sizes = rows.groupBy("size").agg(F.count("*").alias("count"), F.max("length").alias("longest")).orderBy(
        F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, total = rows.where(F.col("size") == sizes["size"]).drop("length"), sizes["count"]
    draw = F.pmod(F.xxhash64("vec_id"), F.lit(total)) < sample_rows
    sample = sorted(bytes(r.vector) for r in rows.where(draw).select("vector").collect())
    sample = sample or [bytes(rows.first().vector)]
    index = MultiIndex(np.stack([np.frombuffer(v, np.float64) for v in sample]), centroids, sizes["longest"])

    coding = shared_object(spark, index)
    coded = stored(rows.mapInArrow(lambda b: _coded(b, coding()), "vec_id long, vector binary, size long, first long, second long"),
                   f"{folder}/entries")
    for first, second, n in coded.groupBy("first", "second").count().collect():
        index.cells[first, second] = n
    full = shared_object(spark, index)

    # A centroid with many entries has many blocks, so no block outgrows a task.
    blocks = F.array(*[F.lit(int(1 + n // block_rows)) for n in index.cells.sum(axis=1)])
    entries = coded.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.get(blocks, F.col("first").cast("int")))).groupBy(
        "first", "block").agg(F.collect_list(F.struct("vec_id", "vector", "second")).alias("entries"))
    wanted = max(k + 1, int(np.ceil(share * total)))
    queries = rows.where(F.col("vec_id") % query_every == 0).select("vec_id", "vector").mapInArrow(
        lambda b: _routed(b, full(), wanted), "query_id long, query binary, first long, cells long")
    part = F.pmod(F.xxhash64("query_id"), F.lit(1 + total // query_every // block_rows))
    queries = queries.groupBy("first", part.alias("part")).agg(
        F.collect_list(F.struct("query_id", "query", "cells")).alias("queries"))
    joined = entries.join(queries, "first").select("entries", "queries").repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")))
    best = joined.mapInArrow(lambda b: _scored(b, full(), k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"))
