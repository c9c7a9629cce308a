"""Near-duplicate documents by an exact Jaccard join over word shingles.

The join partitions vertically: the global order of shingles (by hash) is cut into
fragments, each task sees one fragment of every document, and what it counts there is
summed afterwards.

1. Documents with equal shingle sets form one class; only classes are compared.
2. Each fragment finds the shingles that at least two classes hold. Summed over the
   fragments they bound the overlap a class can have with any other, so classes with
   too few shared shingles leave before any pair is formed.
3. The rest look for partners by their rarest shingles (a prefix that two linked sets
   can't both miss); `links_within_groups` keeps the pairs under one shingle few.
4. Overlaps of candidate pairs are counted per fragment and summed per pair.

Large groups of near copies thus cost a number of pairs in proportion to their size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.components import document_components, links_within_groups
from storelens.llm.storage import run_folder, ship, stored
from storelens.llm.textbytes import class_ids, shingle_sets, text_chunks
from storelens.sources.tables import read_table

COUNT_PARTS = 2


def _set_rows(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_chunks(batches):
        sets = shingle_sets(data, offsets, size)
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(class_ids(sets))],
            ["doc_id", "n_shingles", "class_id"])


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(values))


def _fragment_rows(batches: Iterable[pa.RecordBatch], size: int, fragments: int) -> Iterator[pa.RecordBatch]:
    """One row per run of texts and fragment: classes, their set sizes, their counts here, and the shingles."""
    for _, data, offsets in text_chunks(batches):
        sets = shingle_sets(data, offsets, size)
        classes, kept = np.unique(class_ids(sets), return_index=True)
        sizes = np.array([len(sets[k]) for k in kept], np.int32)
        if not sizes.sum():
            continue
        grams = np.concatenate([sets[k] for k in kept])
        owner = np.repeat(np.arange(len(kept)), sizes)
        fragment = ((grams >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int32)
        order = np.argsort(fragment, kind="stable")
        grams, owner, fragment = grams[order], owner[order], fragment[order]
        run = np.flatnonzero(np.concatenate(([True], (np.diff(owner) != 0) | (np.diff(fragment) != 0))))
        counts = np.diff(np.append(run, len(owner))).astype(np.int32)
        here, first = np.unique(fragment[run], return_index=True)
        ends = np.append(first[1:], len(run))
        yield pa.RecordBatch.from_arrays(
            [pa.array(here), _lists(classes[owner[run]], ends), _lists(sizes[owner[run]], ends),
             _lists(counts, ends), _lists(grams.view(np.int64), np.cumsum(counts)[ends - 1])],
            ["fragment", "classes", "sizes", "counts", "grams"])


def _shared_grams(batches: Iterable[pa.RecordBatch], fragments: int) -> Iterator[pa.RecordBatch]:
    """Of one task's fragments: the shingles that several classes hold, sent on to the buckets of these classes."""
    parts = [[b.column(k).flatten().to_numpy() for k in ("classes", "sizes", "counts", "grams")] for b in batches]
    if not parts:
        return
    classes, sizes, counts, grams = (np.concatenate(x) for x in zip(*parts))
    del parts
    owner = np.repeat(np.arange(len(classes)), counts)
    order = np.lexsort((classes[owner], grams))
    grams, owner = grams[order], owner[order]
    again = np.zeros(len(grams), bool)
    again[1:] = (grams[1:] == grams[:-1]) & (classes[owner[1:]] == classes[owner[:-1]])
    grams, owner = grams[~again], owner[~again]
    start = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
    held = np.diff(np.append(start, len(grams)))
    held = np.repeat(held, held)
    yield from _class_rows(classes[owner], sizes[owner], grams, held, held > 1, fragments)


def _class_rows(classes: np.ndarray, sizes: np.ndarray, grams: np.ndarray, held: np.ndarray, keep: np.ndarray,
                buckets: int) -> Iterator[pa.RecordBatch]:
    """The kept entries as one row per bucket of classes."""
    order = np.flatnonzero(keep)
    bucket = (classes[order].view(np.uint64) % np.uint64(buckets)).astype(np.int32)
    order, bucket = order[np.argsort(bucket, kind="stable")], np.sort(bucket, kind="stable")
    here, start = np.unique(bucket, return_index=True)
    ends = np.append(start[1:], len(bucket))
    yield pa.RecordBatch.from_arrays(
        [pa.array(here), *(_lists(column[order], ends) for column in (classes, sizes, grams, held.astype(np.int32)))],
        ["bucket", "classes", "sizes", "grams", "held"])


def _supported(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Classes with enough shared shingles to link with any other, and these shingles, rarest first."""
    parts = [[b.column(k).flatten().to_numpy() for k in ("classes", "sizes", "grams", "held")] for b in batches]
    if not parts:
        return
    classes, sizes, grams, held = (np.concatenate(x) for x in zip(*parts))
    del parts
    _, place, support = np.unique(classes, return_inverse=True, return_counts=True)
    keep = 100 * support[place] >= percent * sizes.astype(np.int64)
    classes, sizes, grams, held = classes[keep], sizes[keep], grams[keep], held[keep]
    order = np.lexsort((grams, held, classes))
    classes, sizes, grams = classes[order], sizes[order], grams[order]
    start = np.flatnonzero(np.concatenate(([True], classes[1:] != classes[:-1]))) if len(classes) else np.zeros(0, int)
    ends = np.append(start[1:], len(classes))[:len(start)]
    rows = pa.RecordBatch.from_arrays(
        [pa.array(classes[start]), pa.array(sizes[start].astype(np.int64)), pa.array((ends - start).astype(np.int64)),
         _lists(grams, ends)], ["class_id", "n", "support", "grams"])
    for k in range(0, rows.num_rows, 1000):
        yield rows.slice(k, 1000)


def _part(part: int) -> Column:
    return F.struct(F.lit(part).alias("part"),
                    F.filter("grams", lambda g: F.pmod(g, F.lit(COUNT_PARTS)) == part).alias("grams"))


def _overlaps(pairs: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the similarity; overlaps are counted per part and summed."""
    left = parts.select(F.col("class_id").alias("a"), "part", F.col("n").alias("n_a"), F.col("grams").alias("grams_a"))
    right = parts.select(F.col("class_id").alias("b"), "part", F.col("n").alias("n_b"), F.col("grams").alias("grams_b"))
    partial = pairs.join(left, "a").join(right, ["b", "part"]).select(
        "a", "b", "n_a", "n_b", F.size(F.array_intersect("grams_a", "grams_b")).alias("both"))
    total = partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("both").alias("both"))
    return total.where(100 * F.col("both") >= percent * (F.col("n_a") + F.col("n_b") - F.col("both"))).select("a", "b")


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    A document's set holds its distinct shingles of `size` words (A-Z folded, words split at
    ASCII white space); a shorter text is one shingle. Two documents link when the sets'
    Jaccard similarity is at least `percent`. NULL, empty and blank texts have no shingles
    and link with nothing. Repeated rows each return; rows without doc_id take part and
    never name a component other than NULL. Other columns are ignored.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "near-duplicates")
    ship("storelens.llm.textbytes", __name__)
    texts = documents.select("doc_id", "text")
    sets = stored(texts.mapInArrow(lambda b: _set_rows(b, size), "doc_id long, n_shingles long, class_id long"),
                  f"{folder}/sets")

    fragments = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cut = texts.select("doc_id", "text").mapInArrow(
        lambda b: _fragment_rows(b, size, fragments),
        "fragment int, classes array<long>, sizes array<int>, counts array<int>, grams array<long>")
    shared = cut.repartition(fragments, "fragment").mapInArrow(
        lambda b: _shared_grams(b, fragments),
        "bucket int, classes array<long>, sizes array<int>, grams array<long>, held array<int>")
    support = stored(shared.repartition(fragments, "bucket").mapInArrow(
        lambda b: _supported(b, percent), "class_id long, n long, support long, grams array<long>"), f"{folder}/support")

    needed = F.ceil(F.col("n") * percent / 100)
    prefix = F.greatest(F.lit(0), F.col("support") - needed + 1).cast("int")
    # left: shared shingles from this one on, so the most a pair can overlap if this is its first common one.
    entries = stored(support.select("class_id", "n", "support", F.posexplode(
        F.slice("grams", F.lit(1), prefix)).alias("at", "gram")).select(
            "class_id", "n", F.col("gram").alias("key"), (F.col("support") - F.col("at")).alias("left"),
            (F.col("support") / F.col("n")).alias("shared")), f"{folder}/prefixes")
    parts = stored(support.select("class_id", "n", F.explode(F.array(*[_part(k) for k in range(COUNT_PARTS)])).alias("p"))
                   .select("class_id", "n", "p.*"), f"{folder}/parts")

    links = links_within_groups(entries, percent, lambda pairs: _overlaps(pairs, parts, percent), folder)
    return document_components(sets, links, f"{folder}/all")


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the near-duplicate component it belongs to."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
