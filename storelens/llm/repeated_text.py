"""Removal of byte strings that occur more than once in a corpus.

Every string of `length` bytes is a window. Windows are narrowed down in rounds, each with a
longer seed: the seed of a window is its substring of that many bytes with the least hash, so
equal windows have equal seeds at equal places. Neighbouring windows with one seed form a run.
A run whose seed stands nowhere else drops out; a run whose whole text occurs again is
repeated throughout; only runs with part of their text elsewhere enter the next round, with
one specimen of each repeated text they might match. In the last round the seed is the window.

Runs are counted and joined as plain rows, so a passage that very many documents share is
spread over tasks like any other, and its copies shrink to one specimen after the first round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.storage import run_folder, ship, stored
from storelens.llm.textbytes import byte_codes, mixed, prefix_sums, text_chunks
from storelens.sources.tables import read_table

_PLACE = np.uint64((1 << 31) - 1)
_SPANS = "array<struct<first:long,last:long>>"
#: Bytes of text looked at together; hashing takes some hundred bytes of memory for each.
_TOGETHER = 1 << 19


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` consecutive values, from running minima of blocks of that width."""
    if width == 1:
        return values
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def _runs(batches: Iterable[pa.RecordBatch], length: int, seed: int) -> Iterator[pa.RecordBatch]:
    """Runs of windows with one seed: row, first and last window, hash of the seed and of the run's text."""
    for rows, data, offsets in text_chunks(batches, limit=_TOGETHER):
        if len(data) < length:
            continue
        marks = np.zeros(len(data) + 1, np.int32)
        if "spans" in rows.schema.names:
            spans = rows.column("spans")
            base = np.repeat(offsets[:-1], spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            first, last = (spans.flatten().field(k).to_numpy() + base for k in ("first", "last"))
        else:
            long = np.flatnonzero(np.diff(offsets) >= length)
            first, last = offsets[long], offsets[long + 1] - length
        np.add.at(marks, first, 1)
        np.add.at(marks, last + 1, -1)
        windows = np.flatnonzero(np.cumsum(marks[:-1]))
        if not len(windows):
            continue
        sums, inverse = prefix_sums(data, byte_codes(fold_case=False))
        grams = mixed((sums[seed:] - sums[:-seed]) * inverse[:len(sums) - seed])
        places = np.arange(len(grams), dtype=np.uint64)
        least = _sliding_least(grams & ~_PLACE | places, length - seed + 1)[windows] & _PLACE
        owner = np.searchsorted(offsets, windows, "right") - 1
        start = np.flatnonzero(np.concatenate(([True], (np.diff(windows) != 1) | (np.diff(least) != 0) | (np.diff(owner) != 0))))
        first, last = windows[start], windows[np.append(start[1:], len(windows)) - 1]
        text = mixed((sums[last + length] - sums[first]) * inverse[first] + (last - first).astype(np.uint64))
        begin = offsets[owner[start]]
        yield pa.RecordBatch.from_arrays(
            [rows.column("row").take(pa.array(owner[start])), pa.array(first - begin), pa.array(last - begin),
             pa.array(grams[least[start].astype(np.int64)].view(np.int64)), pa.array(text.view(np.int64))],
            ["row", "first", "last", "seed", "text"])


def _refined(texts: DataFrame, length: int, seed: int, folder: str) -> DataFrame:
    """Runs whose seed occurs again: row, first, last, repeated (throughout), open (for the next round)."""
    runs = stored(texts.mapInArrow(lambda b: _runs(b, length, seed), "row long, first long, last long, seed long, text long"),
                  f"{folder}/runs-{seed}")
    pick = F.xxhash64("row", "first")
    texts_of = runs.groupBy("seed", "text").agg(F.count("*").alias("copies"), F.min(pick).alias("specimen"))
    seeds = texts_of.groupBy("seed").agg(F.sum("copies").alias("n"), F.count("*").alias("texts")).where("n > 1").drop("n")
    known = texts_of.join(seeds, "seed")
    return stored(runs.join(known, ["seed", "text"]).select(
        "row", "first", "last", (F.col("copies") > 1).alias("repeated"),
        ((F.col("texts") > 1) & ((F.col("copies") == 1) | (F.col("specimen") == pick))).alias("open")), f"{folder}/refined-{seed}")


def _spans_by_row(runs: DataFrame, name: str) -> DataFrame:
    return runs.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias(name))


def _cut(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Each text less its repeated windows."""
    for rows, data, offsets in text_chunks(batches, limit=_TOGETHER):
        out = []
        for k, spans in enumerate(rows.column("spans").to_pylist()):
            text, at, kept, removed, count = data[offsets[k]:offsets[k + 1]].tobytes(), 0, [], 0, 0
            end = -1
            for span in spans or []:
                if span["first"] > end:
                    kept.append(text[max(at, 0):span["first"]])
                    count += 1
                stop = max(end, span["last"] + length)
                removed += stop - max(end, span["first"])
                at = end = stop
            kept.append(text[at:])
            rest = b"".join(kept)
            out.append((len(text), removed, count, hashlib.sha256(rest).hexdigest(), rest.decode(errors="ignore")))
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), *(pa.array(c) for c in zip(*out))],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])


def without_repeats(documents: DataFrame, length: int = 400, seeds: tuple[int, ...] = (128, 384)) -> DataFrame:
    """Each document less every byte of a `length`-byte string that also starts anywhere else.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 (of the bytes
    left) and kept_text (without characters cut in half). Strings are judged on the input, so all
    copies go, the first too. They may overlap and may lie in one document, never across two. NULL
    texts are empty; texts shorter than `length` stay whole. Equal rows count as copies of each
    other. Other columns are ignored.
    """
    folder = run_folder(documents.sparkSession, "repeated-text")
    ship("storelens.llm.textbytes", __name__)
    texts = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    found = _refined(texts.select("row", "text"), length, seeds[0], folder)
    # Texts with a seed in common are kept at hand for the next rounds; the rest are done.
    touched = found.select("row").distinct().withColumn("touched", F.lit(True))
    split = stored(texts.join(touched, "row", "left").select(
        "doc_id", "row", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        F.when(F.col("touched"), F.col("text")).alias("text"), F.when(F.col("touched").isNull(), F.col("text")).alias("whole"),
        F.col("touched").isNotNull().alias("touched")).withColumn(
            "kept_sha256", F.when(~F.col("touched"), F.sha2(F.coalesce("whole", F.lit("")), 256))), f"{folder}/texts")
    shared = split.where("touched").select("doc_id", "row", "text")
    repeated = found.where("repeated")
    for seed in (*seeds[1:], length):
        spans = _spans_by_row(found.where("open"), "spans")
        found = _refined(shared.join(spans, "row").select("row", "text", "spans"), length, seed, folder)
        repeated = repeated.unionByName(found.where("repeated"))
    cut = shared.join(_spans_by_row(repeated, "spans"), "row", "left").select("doc_id", "text", "spans").mapInArrow(
        lambda b: _cut(b, length),
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")
    return split.where("NOT touched").select(
        "doc_id", "n_bytes", F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"),
        "kept_sha256", F.coalesce("whole", F.lit("")).alias("kept_text")).unionByName(cut)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without its repeated 400-byte strings, the text included."""
    return without_repeats(read_table(spark, tables_dir, "documents"))
