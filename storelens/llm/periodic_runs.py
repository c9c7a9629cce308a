"""Periodic runs of words, such as looping output or a line pasted many times over.

A suffix automaton grows by one word at a time. Its states form a tree, in which the path from
the root to the newest state holds every string that ends at the newest word. Each state knows
where its strings last ended. As that is the same for whole stretches of a path, it is kept per
stretch, in splay trees with link-cut access: a new word walks its path stretch by stretch and
recolours it with its own position. Where a stretch last ended d words ago and its longest
string has at least d words, that string and its earlier copy touch or overlap: a square of
period d, and all that they cover together repeats every d words. The last word of a run finds
it at full length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.storage import ship
from storelens.llm.textbytes import mixed, text_chunks, word_hashes
from storelens.sources.tables import read_table


class LastEnds:
    """Where the strings of each state last ended, per stretch of a path in the tree of states.

    Each stretch is a splay tree ordered by depth; only its root holds the position. The parent of
    such a root is the state above the stretch. State 0 stands for none.
    """

    def __init__(self):
        self.up, self.left, self.right, self.last = [0], [0], [0], [-1]

    def add(self, parent: int) -> None:
        """A new state below `parent`, as a stretch of its own that has not ended anywhere."""
        self.up.append(parent)
        self.left.append(0)
        self.right.append(0)
        self.last.append(-1)

    def insert_above(self, state: int) -> None:
        """A new state between `state` and its parent, with the same last end."""
        self.splay(state)
        above, new = self.left[state], len(self.up)
        self.add(state)
        self.left[new], self.left[state] = above, new
        if above:
            self.up[above] = new

    def splay(self, x: int) -> None:
        """Make x the root of its stretch."""
        up, left, right = self.up, self.left, self.right
        y = up[x]
        while y and (left[y] == x or right[y] == x):
            z = up[y]
            inner = z and (left[z] == y or right[z] == y)
            if inner:  # turn the parent first if both steps lead the same way, else x twice
                self._turn(y if (left[z] == y) == (left[y] == x) else x)
            self._turn(x)
            y = up[x]

    def _turn(self, x: int) -> None:
        """Swap x with its parent in the splay tree."""
        up, left, right = self.up, self.left, self.right
        y = up[x]
        z = up[y]
        if left[y] == x:
            moved = left[y] = right[x]
            right[x] = y
        else:
            moved = right[y] = left[x]
            left[x] = y
        if moved:
            up[moved] = y
        up[y], up[x] = x, z
        if left[z] == y and z:
            left[z] = x
        elif right[z] == y and z:
            right[z] = x
        else:
            self.last[x] = self.last[y]

    def recolour(self, state: int, position: int) -> Iterator[tuple[int, int]]:
        """(deepest state, last end) of each stretch from `state` to the root, which then all end at `position`."""
        up, right, last = self.up, self.right, self.last
        below = 0
        while state:
            self.splay(state)
            if last[state] >= 0:
                yield state, last[state]
            if right[state]:
                last[right[state]] = last[state]
            right[state] = below
            below, state = state, up[state]
        last[below] = position


def find_runs(words: Sequence, shortest: int = 6, repeats: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs of at least `shortest` words and `repeats` periods, by start, then period."""
    ends = LastEnds()
    ends.add(0)
    edges: list[dict] = [{}, {}]
    link, length = [0, 0], [0, 0]
    newest, found = 1, {}
    for position, word in enumerate(words):
        state, newest = newest, len(link)
        ends.add(0)
        edges.append({})
        length.append(position + 1)
        link.append(1)
        while state and word not in edges[state]:
            edges[state][word] = newest
            state = link[state]
        if state:
            target = edges[state][word]
            if length[target] != length[state] + 1:  # the strings that end here now part from the longer ones
                ends.insert_above(target)
                part = len(link)
                edges.append(dict(edges[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = part
                while state and edges[state].get(word) == target:
                    edges[state][word] = part
                    state = link[state]
                target = part
            link[newest] = target
        ends.up[newest] = link[newest]
        for state, last in ends.recolour(newest, position):
            period, size = position - last, length[state]
            if size >= (repeats - 1) * period and size + period >= shortest:
                found[position - size - period + 1, period] = size + period
    return [(start, size, period) for (start, period), size in sorted(found.items())]


def repeating_stretches(data: np.ndarray, offsets: np.ndarray, repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, end) of the stretches that can hold a run; words are numbered through all texts.

    Every three neighbouring words of a run stand in it again no farther away than its period, so
    within one part in `repeats` of the stretch.
    """
    words, bounds = word_hashes(data, offsets)
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(bounds))
    at = np.flatnonzero(text[2:] == text[:-2])
    triples = text[at]
    for k in range(3):
        triples = mixed(triples * np.uint64(0x9E3779B97F4A7C15) + words[at + k])
    order = np.argsort(triples, kind="stable")
    gap = np.where(np.diff(triples[order]) == 0, np.diff(at[order]), len(words) + 1)
    nearest = np.empty(len(at), np.int64)
    nearest[order] = np.minimum(np.append(gap, len(words) + 1), np.concatenate(([len(words) + 1], gap)))[:len(at)]
    at, nearest = at[nearest <= len(words)], nearest[nearest <= len(words)]
    while True:
        inside = np.zeros(len(words) + 1, bool)
        for k in range(3):
            inside[at + k] = True
        # A text's first word never continues a stretch of the text before.
        starts = np.flatnonzero(inside[:-1] & ~(np.concatenate(([False], inside[:-2])) & (np.diff(text, prepend=text[:1]) == 0)))
        ends = np.flatnonzero(inside[:-1] & ~(inside[1:] & (np.diff(text, append=text[-1:]) == 0))) + 1
        near = repeats * nearest <= (ends - starts)[np.searchsorted(starts, at, "right") - 1]
        if near.all():
            return starts, ends
        at, nearest = at[near], nearest[near]


def _with_runs(batches: Iterable[pa.RecordBatch], shortest: int, repeats: int) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for rows, data, offsets in text_chunks(batches):
        starts, ends = repeating_stretches(data, offsets, repeats)
        blob, first, runs, texts = data.tobytes(), 0, [], []
        at = 0
        for begin, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            words, own = blob[begin:stop].split(), []
            while at < len(starts) and starts[at] < first + len(words):
                start, end = int(starts[at]) - first, int(ends[at]) - first
                own += [(start + s, size, period) for s, size, period in find_runs(words[start:end], shortest, repeats)]
                at += 1
            first += len(words)
            if own:
                dropped = np.zeros(len(words), bool)
                for start, size, period in own:
                    dropped[start + period:start + size] = True
                words = [w for w, gone in zip(words, dropped.tolist()) if not gone]
            runs.append([{"start": a, "length": b, "period": c} for a, b, c in own])
            texts.append(b" ".join(words).decode())
        out = {name: rows.column(name) for name in rows.schema.names} | {"runs": pa.array(runs, kind), "collapsed": pa.array(texts, pa.string())}
        yield pa.RecordBatch.from_arrays(list(out.values()), list(out))


def periodic_runs(documents: DataFrame, shortest: int = 6, repeats: int = 4) -> DataFrame:
    """`documents` with runs (start, length, period in words) and collapsed, the text with each run cut to one period.

    A run is a stretch of words that repeats with its smallest period, as long as it goes, and has
    at least `shortest` words (4 or more) and `repeats` periods (3 or more). Words are split at ASCII
    white space and compared exactly; they are numbered from 0. A word stays out of collapsed if any
    run holds it after its first period; the others are joined by one space.

    NULL and blank texts have no runs and an empty collapsed text. Repeated rows each return. Columns
    of documents called runs or collapsed are replaced.
    """
    ship("storelens.llm.textbytes", __name__)
    rows = documents.drop("runs", "collapsed")
    schema = rows.withColumns({"runs": F.array().cast("array<struct<start:long,length:long,period:long>>"),
                               "collapsed": F.lit("")}).schema
    return rows.mapInArrow(lambda b: _with_runs(b, shortest, repeats), schema)


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: number of runs, its longest run (ties: smallest start, then period), and digests of all runs and of the collapsed text."""
    found = periodic_runs(documents.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.col2")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.col3")).alias("period"),
        F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def document_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periodic runs of every document."""
    return run_report(read_table(spark, tables_dir, "documents"))
