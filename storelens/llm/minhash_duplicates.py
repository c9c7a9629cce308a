"""Near-duplicate documents by MinHash signatures, verified batch by batch.

Each position of a signature agrees between two shingle sets with a chance equal to their
similarity. So after some positions the number of agreements bounds the similarity: by Bayes'
rule, with any similarity as likely beforehand, a comparison ends as soon as the chance that
the pair still reaches the wanted similarity is below `miss`.

1. A document whose signature hardly agrees with that of any other leaves at once. Those left
   are checked on their shingles: who shares too few with all others together leaves too.
2. Documents that agree in a whole band of positions form a group; `links_within_groups` picks
   the pairs to compare, in proportion to the group's size.
3. A pair's signatures are compared a batch at a time until the bound prunes it. Survivors are
   confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.components import SKETCH_WORDS, document_components, links_within_groups
from storelens.llm.storage import run_folder, shared_object, ship, stored
from storelens.llm.textbytes import class_ids, shingle_sets, text_chunks
from storelens.sources.tables import read_table

#: 30 bands of 6 positions: two sets of similarity 0.85 meet in no band once in 1.5 million times.
BANDS, BAND_SIZE = 30, 6
#: Positions compared before the first decision on a document, and between decisions on a pair.
BATCH = 30
#: Size of the map that tells tasks which texts to read again. With very many likely classes it lets others through too.
FILTER_BITS = 1 << 25


def least_agreements(positions: int, similarity: float, miss: float) -> int:
    """The fewest agreements among so many positions that leave a chance of at least `miss` for the similarity."""
    chance = 0.0
    for agreed in range(positions + 1):
        chance += comb(positions + 1, agreed) * similarity ** agreed * (1 - similarity) ** (positions + 1 - agreed)
        if chance >= miss:
            return agreed
    return positions


def signatures(sets: list[np.ndarray], positions: int) -> np.ndarray:
    """(set, position): the smallest of the set's shingles under one hash function a position; no set may be empty."""
    factors = np.random.default_rng(20240611).integers(0, 1 << 63, positions, dtype=np.uint64) << np.uint64(1) | np.uint64(1)
    shingles, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), positions), np.int32)
    for k, factor in enumerate(factors):
        out[:, k] = (np.minimum.reduceat(shingles * factor, starts) >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return out


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """(set, word): as many bits for each set, those of its shingles' hashes set."""
    bits = np.zeros((len(sets), 64 * SKETCH_WORDS), bool)
    bits[np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets) % np.uint64(64 * SKETCH_WORDS)] = True
    return np.packbits(bits, axis=1).view(np.int64)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(values.ravel()))


def _first_rows(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """One row a document; of equal sets in a run only the first carries the first batch of its signature."""
    for rows, data, offsets in text_chunks(batches):
        sets = shingle_sets(data, offsets, size)
        classes, sizes = class_ids(sets), np.array([len(s) for s in sets])
        own = np.zeros(len(sets), bool)
        own[np.unique(classes, return_index=True)[1]] = True
        own &= sizes > 0
        marks = signatures([s for s, first in zip(sets, own) if first], BATCH) if own.any() else np.zeros(0, np.int32)
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(sizes), pa.array(classes), _lists(marks, own * BATCH)],
                                         ["doc_id", "n_shingles", "class_id", "signature"])


def _likely_rows(batches: Iterable[pa.RecordBatch], size: int, marked: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Whole signatures, sketches and shingles of the sets whose class is marked."""
    for _, data, offsets in text_chunks(batches):
        sets = shingle_sets(data, offsets, size)
        classes, first = np.unique(class_ids(sets), return_index=True)
        place = classes & (FILTER_BITS - 1)
        keep = (marked[place >> 3] >> (place & 7) & 1).astype(bool) & np.array([len(sets[k]) > 0 for k in first], bool)
        if keep.any():
            kept = [sets[k] for k in first[keep]]
            each, sizes = np.ones(len(kept), int), np.array([len(s) for s in kept])
            yield pa.RecordBatch.from_arrays(
                [pa.array(classes[keep]), pa.array(sizes), _lists(signatures(kept, BANDS * BAND_SIZE), each * BANDS * BAND_SIZE),
                 _lists(sketches(kept), each * SKETCH_WORDS), _lists(np.concatenate(kept).view(np.int64), sizes)],
                ["class_id", "n", "signature", "bits", "shingles"])


def _marked(classes: DataFrame) -> np.ndarray:
    """A bit map of fixed size in which every class_id of `classes` has its bit set."""
    place = F.col("class_id").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1  # Spark counts bits from 1
    found = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for part, bits in classes.groupBy(F.bitmap_bucket_number(place)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place))).toLocalIterator():
        found[part - 1] = np.frombuffer(bits, np.uint8)
    return found.ravel()


def _alike(batches: Iterable[pa.RecordBatch], similarity: float, miss: float) -> Iterator[pa.RecordBatch]:
    """The pairs that no batch of positions prunes."""
    steps = range(BATCH, BANDS * BAND_SIZE + 1, BATCH)
    needed = [least_agreements(n, similarity, miss) for n in steps]
    for pairs in batches:
        one, two = (pairs.column(name).flatten().to_numpy().reshape(pairs.num_rows, -1) for name in ("signature", "other"))
        left, agreed = np.arange(pairs.num_rows), np.zeros(pairs.num_rows, int)
        for stop, least in zip(steps, needed):
            part = slice(stop - BATCH, stop)
            agreed = agreed + (one[left, part] == two[left, part]).sum(axis=1)
            left, agreed = left[agreed >= least], agreed[agreed >= least]
        yield pairs.select(["a", "b"]).take(pa.array(left))


def _met(values: DataFrame, *by: str) -> DataFrame:
    """The rows of `values` whose columns `by` occur under another class_id too."""
    several = values.groupBy(*by).agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low <> high")
    return values.join(several.select(*by), list(by))


def minhash_duplicates(documents: DataFrame, size: int = 5, percent: int = 85, miss: float = 1e-7) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (the smallest doc_id reachable by links) and kept.

    A document's set holds its distinct shingles of `size` words (A-Z folded, words split at
    ASCII white space); a shorter text is one shingle. Two documents link when the sets' Jaccard
    similarity is at least `percent`; every link is confirmed on the full sets. A link is missed
    with a chance of about `miss` in each comparison, and of 7e-7 by the bands, if it lies right at
    85 percent, and less above; for a lower `percent` the bands miss more. kept marks the document
    that names its component.

    NULL, empty and blank texts have no shingles, link with nothing and are kept. Repeated rows
    each return; rows without doc_id take part, name a component only if all its rows lack one,
    and are kept only then. Other columns are ignored.
    """
    folder = run_folder(documents.sparkSession, "minhash-duplicates")
    ship("storelens.llm.textbytes", __name__)
    texts = documents.select("doc_id", "text")
    signed = stored(texts.mapInArrow(lambda b: _first_rows(b, size), "doc_id long, n_shingles long, class_id long, signature array<int>"),
                    f"{folder}/documents")

    # A class counts each position once, however many copies of its row there are.
    positions = signed.select("class_id", F.posexplode("signature").alias("at", "value"))
    agreed = F.bit_count(F.bit_or(F.expr("shiftleft(1L, at)")))
    met = stored(_met(positions, "at", "value").groupBy("class_id").agg(agreed.alias("agreed")).where(
        F.col("agreed") >= least_agreements(BATCH, percent / 100, miss)).select("class_id"), f"{folder}/met")
    marked = shared_object(documents.sparkSession, _marked(met))
    likely = texts.mapInArrow(lambda b: _likely_rows(b, size, marked()),
                              "class_id long, n long, signature array<int>, bits array<long>, shingles array<long>")
    likely = stored(likely.join(met, "class_id").dropDuplicates(["class_id"]), f"{folder}/likely")

    shared = _met(likely.select("class_id", F.explode("shingles").alias("shingle")), "shingle").groupBy("class_id").agg(
        F.count("*").alias("left"))
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                        lambda k: F.xxhash64(k, F.slice("signature", k * BAND_SIZE + 1, BAND_SIZE)))
    entries = stored(likely.join(shared, "class_id").where(100 * F.col("left") >= percent * F.col("n")).select(
        F.explode(bands).alias("key"), "class_id", "n", "left", (F.col("left") / F.col("n")).alias("shared")), f"{folder}/bands")

    def linked(pairs: DataFrame) -> DataFrame:
        marks = pairs.join(likely.select(F.col("class_id").alias("a"), "signature"), "a").join(
            likely.select(F.col("class_id").alias("b"), F.col("signature").alias("other")), "b")
        alike = marks.mapInArrow(lambda b: _alike(b, percent / 100, miss), "a long, b long")
        both = F.size(F.array_intersect("shingles", "others"))
        return alike.join(likely.select(F.col("class_id").alias("a"), "n", "shingles"), "a").join(
            likely.select(F.col("class_id").alias("b"), F.col("n").alias("m"), F.col("shingles").alias("others")), "b").where(
                100 * both >= percent * (F.col("n") + F.col("m") - both)).select("a", "b")

    links = links_within_groups(entries, percent, linked, folder, likely.select("class_id", "bits"))
    found = document_components(signed, links, f"{folder}/all")
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def duplicates_by_minhash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of texts that are 85 percent alike, and whether it stays."""
    return minhash_duplicates(read_table(spark, tables_dir, "documents"))
