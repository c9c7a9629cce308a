"""Hard negatives for contrastive training, scored with tables of partial sums.

Vectors are compared as whole numbers. Every candidate is kept as bit planes: one byte holds
one bit of eight neighbouring dimensions. For an anchor, a table per eight dimensions lists
the sum of every subset of its components there, so a byte of a candidate looks up what eight
multiplications would give. Going from the highest plane to the lowest, doubling what is there
and adding the next lookups gives the exact inner product.

Candidates are packed in blocks and every block meets every batch of anchors, first those of
the anchor's own label for its positives, then all others for the negatives. A task takes the
blocks of a batch one after another and keeps only the best so far, so what it passes on
doesn't grow with the number of blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.storage import run_folder, ship, stored

#: Vectors of this squared length or more take no part, so every score fits a long a hundred times over.
LONGEST = 2.0 ** 53


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """(plane, row, group of eight dimensions) as bytes, the sign plane first."""
    planes = int(np.abs(rows).max(initial=0)).bit_length() + 1
    return np.stack([np.packbits((rows >> p & 1).astype(np.uint8), axis=1, bitorder="little") for p in range(planes)[::-1]])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """(group of eight dimensions, subset, anchor): the sum of the anchor's components in that subset."""
    groups = -(-anchors.shape[1] // 8)
    padded = np.zeros((groups * 8, len(anchors)), anchors.dtype)
    padded[:anchors.shape[1]] = anchors.T
    sums = np.zeros((groups, 256, len(anchors)), anchors.dtype)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + padded[bit::8][:, None]
    return sums


def inner_products(planes: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """(row, anchor): exact products of all rows, given as bit planes, with all anchors."""
    reach = int(np.abs(anchors).sum(axis=1).max(initial=0))  # of the sums over one plane; short numbers add up faster
    sums = subset_sums(anchors.astype(np.int16 if reach < 1 << 15 else np.int32 if reach < 1 << 31 else np.int64))
    total = np.zeros((planes.shape[1], len(anchors)), np.int32 if reach << len(planes) < 1 << 31 else np.int64)
    part, found = (np.empty(total.shape, sums.dtype) for _ in range(2))
    for plane, columns in enumerate(planes):
        part[:] = 0
        for group, subsets in enumerate(columns.T):
            part += np.take(sums[group], subsets, axis=0, out=found, mode="clip")
        total += total
        if plane:
            total += part
        else:  # the highest bit of a negative number counts below zero
            total -= part
    return total


def _fields(rows: pa.StructArray) -> list[np.ndarray]:
    """Ids, labels and vectors of collected rows."""
    ids, labels, vectors = rows.flatten()[:3]
    return [ids.to_numpy(), labels.to_numpy(), vectors.flatten().to_numpy().reshape(len(ids), -1)]


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, rows in zip(batch.column("block"), batch.column("rows")):
            ids, labels, vectors = _fields(rows.values)
            planes = bit_planes(vectors)
            yield pa.RecordBatch.from_arrays(
                [pa.array([block.as_py()], pa.int32()), pa.array([ids]), pa.array([labels]), pa.array([len(planes)]),
                 pa.array([planes.tobytes()], pa.binary())], ["block", "ids", "labels", "planes", "bits"])


class Nearest:
    """The k best candidates so far of each wanted list; an anchor may want several lists.

    List i belongs to anchor `owner[i]` (ascending) and takes scores from `low[i]` to `high[i]`, of the
    anchor's own label if `same`, else of all others. Ties go to the smaller id.
    """

    #: Scores are computed for so many rows and anchors at once, and sorted in when so many have gathered.
    ROWS, ANCHORS, PENDING = 1024, 256, 50_000

    def __init__(self, keys: np.ndarray, labels: np.ndarray, vectors: np.ndarray, owner: np.ndarray, low: np.ndarray, high: np.ndarray,
                 k: int, same: bool) -> None:
        self.keys, self.labels, self.vectors, self.k, self.same = keys, labels, vectors, k, same
        self.low, self.high, self.last = low.copy(), high, np.full(len(low), np.iinfo(np.int64).max)
        self.lists, self.first = np.bincount(owner, minlength=len(keys)), np.searchsorted(owner, np.arange(len(keys)))
        self.found, self.pending = [np.zeros(0, np.int64)] * 3, []
        self._bounds()

    def _bounds(self) -> None:
        """The scores that any list of an anchor still takes."""
        self.lowest, self.highest = np.full(len(self.keys), np.iinfo(np.int64).max), np.full(len(self.keys), np.iinfo(np.int64).min)
        owner = np.repeat(np.arange(len(self.keys)), self.lists)
        np.minimum.at(self.lowest, owner, self.low)
        np.maximum.at(self.highest, owner, self.high)

    def meet(self, ids: np.ndarray, labels: np.ndarray, planes: np.ndarray) -> None:
        pairs = [(np.arange(len(self.keys)), np.arange(len(ids)))]
        if self.same:
            pairs = [(np.flatnonzero(self.labels == label), np.flatnonzero(labels == label)) for label in np.unique(self.labels)]
        for anchors, rows in pairs:
            for part in (anchors[a:a + self.ANCHORS] for a in range(0, len(anchors), self.ANCHORS)):
                for near in (rows[r:r + self.ROWS] for r in range(0, len(rows), self.ROWS)):
                    self._score(part, ids[near], labels[near], planes[:, near])

    def _score(self, anchors: np.ndarray, ids: np.ndarray, labels: np.ndarray, planes: np.ndarray) -> None:
        scores = inner_products(planes, self.vectors[anchors])
        limits = np.iinfo(scores.dtype)
        low, high = (np.clip(x[anchors], limits.min, limits.max).astype(scores.dtype) for x in (self.lowest, self.highest))
        fit = (scores >= low) & (scores <= high)
        if not self.same:
            fit &= labels[:, None] != self.labels[anchors]
        row, anchor = np.nonzero(fit)
        self._add(anchors[anchor], ids[row], scores[row, anchor].astype(np.int64))

    def _add(self, anchor: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        times = self.lists[anchor]
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        wanted, ids, scores, own = np.repeat(self.first[anchor], times) + nth, np.repeat(ids, times), np.repeat(scores, times), np.repeat(self.keys[anchor], times)
        low = self.low[wanted]
        keep = (ids != own) & (scores <= self.high[wanted]) & ((scores > low) | ((scores == low) & (ids < self.last[wanted])))
        self.pending.append((wanted[keep], ids[keep], scores[keep]))
        if sum(len(x[0]) for x in self.pending) > self.PENDING:
            self.best()

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(list, id, score) of what is best so far, list by list and best first."""
        wanted, ids, scores = (np.concatenate(x) for x in zip(self.found, *self.pending))
        order = np.lexsort((ids, -scores, wanted))
        wanted, ids, scores = wanted[order], ids[order], scores[order]
        place = np.arange(len(wanted)) - np.searchsorted(wanted, wanted)
        full = place == self.k - 1
        self.low[wanted[full]], self.last[wanted[full]] = scores[full], ids[full]
        keep = place < self.k
        self.found, self.pending = [wanted[keep], ids[keep], scores[keep]], []
        self._bounds()
        return self.found


def _searches(batches: Iterable[pa.RecordBatch], start: Callable[[pa.Array], Nearest]) -> Iterator[tuple[pa.Array, Nearest]]:
    """(anchors, what they found) for each batch of anchors, which comes before the blocks that it meets."""
    anchors = search = None
    for batch in batches:
        for row in range(batch.num_rows):
            if batch.column("anchors")[row].is_valid:
                if search:
                    yield anchors, search
                anchors = batch.column("anchors")[row].values
                search = start(anchors)
            else:
                ids, labels = (batch.column(name)[row].values.to_numpy() for name in ("ids", "labels"))
                bits = np.frombuffer(batch.column("bits")[row].as_py(), np.uint8)
                search.meet(ids, labels, bits.reshape(batch.column("planes")[row].as_py(), len(ids), -1))
    if search:
        yield anchors, search


def _positives(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    def start(anchors: pa.StructArray) -> Nearest:
        every, limits = np.arange(len(anchors)), np.iinfo(np.int64)
        return Nearest(*_fields(anchors), every, np.full(len(every), limits.min), np.full(len(every), limits.max), k, same=True)

    for _, search in _searches(batches, start):
        anchor, ids, scores = search.best()
        yield pa.RecordBatch.from_arrays(
            [pa.array(search.keys[anchor]), pa.array(ids), pa.array(scores)], ["anchor_id", "positive_id", "positive_score"])


def _negatives(batches: Iterable[pa.RecordBatch], k: int, percent: int) -> Iterator[pa.RecordBatch]:
    def start(anchors: pa.StructArray) -> Nearest:
        positives = anchors.flatten()[3]
        best = positives.flatten().flatten()[1].to_numpy()
        owner = np.repeat(np.arange(len(anchors)), positives.value_lengths().to_numpy())
        return Nearest(*_fields(anchors), owner, -(-percent * best // 100), best, k, same=False)

    for anchors, search in _searches(batches, start):
        positive, best = (x.to_numpy() for x in anchors.flatten()[3].flatten().flatten())
        wanted, ids, scores = search.best()
        keys = np.repeat(search.keys, search.lists)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (keys[wanted], positive[wanted], ids, best[wanted], scores)],
            ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])


def hard_negatives(vectors: DataFrame, anchor_every: int = 100, positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: int = 256, block_rows: int = 8192, batch_anchors: int = 2048) -> DataFrame:
    """For each anchor and positive, the nearest rows of other labels that score no better than the positive.

    Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score. Anchors are
    the rows whose vec_id is a multiple of `anchor_every`. Each component x counts as the whole
    number floor(scale * x), and scores are inner products of these. An anchor's positives are the
    `positives` other rows of its label with the highest scores; the negatives of a positive are the
    `negatives` highest among rows of other labels that reach `percent` of the positive's score
    and don't exceed it. Ties go to the smaller vec_id; fewer rows are returned where fewer exist.

    Rows take no part that lack vec_id or label, whose vector is NULL, empty, holds NULL or a
    non-finite component, or has another length than the most common one, or whose squared length
    in whole numbers reaches 2**53. Of rows that repeat a vec_id the least (label, vector) counts.
    Other columns are ignored.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "hard-negatives")
    ship(__name__)
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(scale * x))
    usable = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0").where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < LONGEST)))
    rows = usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector")).where(
        F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x) < LONGEST)
    rows = stored(rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"), f"{folder}/rows")
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    rows = rows.where(F.size("vector") == common["size"])

    blocks = 1 + common["count"] // block_rows
    draw = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    packed = rows.groupBy(draw(blocks).alias("block")).agg(F.collect_list(F.struct("vec_id", "label", "vector")).alias("rows"))
    packed = stored(packed.mapInArrow(_packed, "block int, ids array<long>, labels array<long>, planes long, bits binary"), f"{folder}/blocks")

    def meeting(anchors: DataFrame) -> DataFrame:
        """Every batch of anchors with every block. A batch is split over as many slots as keep all tasks busy."""
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        batches = 1 + common["count"] // (anchor_every * batch_anchors)
        stripes = min(blocks, -(-tasks // batches))
        grouped = anchors.groupBy(draw(batches).alias("batch")).agg(F.collect_list(F.struct(*anchors.columns)).alias("anchors"))
        grouped = stored(grouped, f"{folder}/batches-{len(anchors.columns)}")
        first = grouped.select("batch", F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))).alias("stripe"), F.lit(-1).alias("block"), "anchors")
        spread = packed.crossJoin(F.broadcast(grouped.select("batch"))).withColumn("stripe", F.col("block") % stripes)
        return first.unionByName(spread, allowMissingColumns=True).repartition(tasks, "batch", "stripe").sortWithinPartitions(
            "batch", "stripe", "block")

    anchors = rows.where(F.col("vec_id") % anchor_every == 0)
    near = meeting(anchors).mapInArrow(lambda b: _positives(b, positives), "anchor_id long, positive_id long, positive_score long")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    near = near.withColumn("place", place).where(F.col("place") <= positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    anchors = stored(anchors.join(near, "vec_id"), f"{folder}/anchors")
    found = meeting(anchors).mapInArrow(
        lambda b: _negatives(b, negatives, percent),
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
