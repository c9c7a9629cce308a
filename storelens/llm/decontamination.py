"""Benchmark decontamination with a generalised suffix automaton over words.

The automaton holds every word sequence of every benchmark item. Training texts stream
through it one word at a time; the state tracks the longest sequence that ends there and
also stands in some item, so one pass finds all windows of all items.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.storage import shared_object, ship
from storelens.llm.textbytes import text_chunks
from storelens.sources.tables import read_table

_KEPT = {*range(48, 58), *range(97, 123), *range(128, 256)}
#: A-Z to a-z; other ASCII than digits and letters to a space, where words end.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b in _KEPT else 32 for b in range(256))


class ItemAutomaton:
    """Suffix automaton of word sequences that knows the items behind each window.

    A window is `window` consecutive words of an item, or a whole shorter item.
    """

    def __init__(self, items: Iterable[tuple[int, bytes]], window: int):
        self.window = window
        self.codes: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        sequences = [(item, [self.codes.setdefault(w, len(self.codes)) for w in text.translate(FOLDED).split()])
                     for item, text in items]
        for _, words in sequences:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.found: dict[int, set[int]] = {}
        self.short: dict[int, dict[int, set[int]]] = {}
        for item, words in sequences:
            size, state = min(window, len(words)), 0
            for k, word in enumerate(words):
                state = self.next[state][word]
                if k + 1 >= size:
                    owner = self._owner(state, size)
                    (self.found.setdefault(owner, set()) if size == window
                     else self.short.setdefault(owner, {}).setdefault(size, set())).add(item)
        self.shortest = min([window, *(size for sizes in self.short.values() for size in sizes)])

    def _owner(self, state: int, size: int) -> int:
        """The state that holds the last `size` words of the sequences of `state`."""
        while self.length[self.link[state]] >= size and state:
            state = self.link[state]
        return state

    def _new(self, length: int, link: int, edges: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(edges)
        return len(self.length) - 1

    def _split(self, state: int, word: int) -> int:
        """The target of `word` from `state`, holding only sequences no longer than one word more."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        state, added = last, self._new(self.length[last] + 1, 0, {})
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = added
            state = self.link[state]
        if state >= 0:
            self.link[added] = self._split(state, word)
        return added

    def scan(self, words: list[int], start: int, spans: list[tuple[int, int]], items: set[int]) -> None:
        """Stream known words; add the spans (word positions from `start`) and items of the windows met."""
        edges, link, length, window = self.next, self.link, self.length, self.window
        state = matched = 0
        for at, word in enumerate(words, start + 1):
            while word not in edges[state]:
                state = link[state]
                if state < 0:
                    break
                matched = length[state]
            if state < 0:
                state = matched = 0
                continue
            state = edges[state][word]
            matched += 1
            if matched >= window:
                spans.append((at - window, at))
                items |= self.found[self._owner(state, window)]
            if self.short:
                up = state
                while up > 0:
                    for size, owners in self.short.get(up, {}).items():
                        if size <= matched:
                            spans.append((at - size, at))
                            items |= owners
                    up = link[up]


def _scan_rows(batches: Iterable[pa.RecordBatch], automaton: ItemAutomaton) -> Iterator[pa.RecordBatch]:
    """The rows with, added to what earlier automata found: word count, hit spans and items."""
    for rows, data, offsets in text_chunks(batches):
        blob = data.tobytes().translate(FOLDED)
        code, counts, spans, items = automaton.codes.get, [], [], []
        for k, (start, stop) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            words = blob[start:stop].split()
            known = list(map(code, words))
            counts.append(len(words))
            hits, met = [], set()
            unknown = np.flatnonzero(np.array([-1, *(-1 if c is None else c for c in known), -1]) < 0)
            for at in np.flatnonzero(np.diff(unknown) > automaton.shortest).tolist():
                first, end = int(unknown[at]), int(unknown[at + 1]) - 1
                automaton.scan(known[first:end], first, hits, met)
            spans.append(rows.column("spans")[k].as_py() + [{"first": a, "last": b - 1} for a, b in merged(hits)]
                         if hits else rows.column("spans")[k].as_py())
            items.append(sorted({*rows.column("items")[k].as_py(), *met}))
        out = {name: rows.column(name) for name in rows.schema.names}
        out |= {"n_words": pa.array(counts, pa.int64()), "spans": pa.array(spans, rows.schema.field("spans").type),
                "items": pa.array(items, pa.list_(pa.int64()))}
        yield pa.RecordBatch.from_arrays(list(out.values()), list(out))


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Half-open spans in order, those that touch or overlap joined."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def benchmark_hits(documents: DataFrame, items: DataFrame, window: int = 10, block_chars: int = 32_000_000) -> DataFrame:
    """`documents` with n_words, spans (hit words, first and last position) and items (ids met).

    Words are runs of digits, letters and non-ASCII characters, A-Z folded. NULL texts have no
    words; items that are NULL or without words, or have no item_id, match nothing. Repeated
    items count once. Item texts go to the tasks in blocks of about `block_chars` characters,
    one automaton each, so a large item table takes more passes instead of more memory.
    Columns of documents called n_words, spans or items are replaced.
    """
    ship("storelens.llm.textbytes", __name__)
    items = items.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    found = documents.drop("n_words", "spans", "items").withColumns({
        "n_words": F.lit(0).cast("long"), "spans": F.array().cast("array<struct<first:int,last:int>>"),
        "items": F.array().cast("array<long>")})
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        automaton = ItemAutomaton([(r.item_id, r.text.encode()) for r in part.toLocalIterator()], window)
        shared = shared_object(documents.sparkSession, automaton)
        found = found.mapInArrow(lambda b, shared=shared: _scan_rows(b, shared()), found.schema)
    return found


def _cut_rows(batches: Iterable[pa.RecordBatch], min_words: int, max_share: float) -> Iterator[pa.RecordBatch]:
    """The rows with long or widely covering spans cut out of the text."""
    for rows in batches:
        texts = rows.column("text").to_pylist()
        for k, spans in enumerate(rows.column("spans").to_pylist()):
            # Spans of different item blocks may overlap.
            spans = merged((s["first"], s["last"] + 1) for s in spans)
            most = max_share * rows.column("n_words")[k].as_py()
            spans = [(a, b) for a, b in spans if b - a >= min_words or b - a > most]
            if spans:
                data = texts[k].encode()
                inside = np.frombuffer(b" " + data.translate(FOLDED) + b" ", np.uint8) != 32
                edges = np.flatnonzero(np.diff(inside)).tolist()  # start and end of each word in turn
                cuts = [0, *(edge for a, b in spans for edge in (edges[2 * a], edges[2 * b - 1])), len(data)]
                texts[k] = b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2])).decode()
        yield rows.set_column(rows.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))


def cut_benchmark_text(documents: DataFrame, items: DataFrame, min_words: int = 10, max_share: float = 0.5) -> DataFrame:
    """All `documents`, with benchmark text cut out of their texts.

    A span goes, from its first word to its last, if it has at least `min_words` words or more
    than `max_share` of the document's. What stands around it stays as it is.
    """
    found = benchmark_hits(documents, items, min_words)
    return found.mapInArrow(lambda b: _cut_rows(b, min_words, max_share), found.schema).select(*documents.columns)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's words that stand in windows of ten words of benchmark items, and those items."""
    found = benchmark_hits(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                           read_table(spark, tables_dir, "benchmark"))
    # Spans of different item blocks may overlap, so positions are counted once each.
    hit = F.size(F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["last"])))))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", hit.cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"), "spans")


def without_benchmark_text(documents: DataFrame, items: DataFrame, min_words: int = 10,
                           max_share: float = 0.0) -> DataFrame:
    """`documents` less those where spans of at least `min_words` hit words cover more than `max_share` of the words.

    Shorter spans, from items below `min_words` words, don't count. Columns stay as they are.
    """
    found = benchmark_hits(documents, items, min_words)
    long_spans = F.filter("spans", lambda s: s["last"] - s["first"] + 1 >= min_words)
    covered = F.aggregate(long_spans, F.lit(0), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.where(covered <= max_share * F.col("n_words")).select(*documents.columns)
