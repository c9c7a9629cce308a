"""Token-id archives: whole documents as ids in compressed, checksummed files.

Documents are sorted by a range partitioning; each task encodes its range and writes one
or more files to shared storage. A file holds blocks of the range coder and, at the end,
a table of its documents:

    magic, bytes per id | blocks | doc table (zlib) | length of the doc table

The manifest lists the files in document order with the ids before each, so a reader finds
any document without reading the rest.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.storage import open_file, run_folder, ship, stored, write_new_file
from storelens.llm.textbytes import text_chunks
from storelens.llm.token_coder import decode_blocks, encode_blocks
from storelens.sources.tables import read_table

MAGIC = b"SLTOK1"
FILE_IDS = 12_000_000
MEMO_WORDS = 1_500_000
#: Stands between words that are encoded together.
_MARK = b"~"
_ROWS = np.dtype([("doc", "<i8"), ("known", "u1"), ("ids", "<i8")])


class WordEncoder:
    """Encodes texts with a tokenizer that never joins characters across white space.

    Words recur, so each is encoded once and remembered. Python workers outlive their tasks
    but shipped code doesn't, so the memory hangs on the imported tokenizers module.
    """

    def __init__(self, tokenizer: bytes, end_id: int):
        import tokenizers

        key = zlib.crc32(tokenizer)
        memories = vars(tokenizers).setdefault("_word_memories", {})
        if key not in memories:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            memories[key] = tokenizers.Tokenizer.from_str(tokenizer.decode()), {}
        self.tokenizer, self.ids = memories[key]
        largest = max(self.tokenizer.get_vocab_size(), end_id + 1)
        self.dtype = np.dtype("<u2" if largest <= 1 << 16 else "<u4")
        self.end = np.array([end_id], self.dtype).tobytes()
        mark = _MARK.decode()
        marks = self.tokenizer.encode(f"{mark} {mark}", add_special_tokens=False).ids
        self.mark = marks[0] if len(marks) == 2 and marks[0] == marks[1] else None

    def _remember(self, words: list[bytes]) -> None:
        for k in range(0, len(words), 10_000):
            part = words[k:k + 10_000]
            found = self.tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
            self.ids.update((w, np.array(f.ids, self.dtype).tobytes()) for w, f in zip(part, found))

    def _remember_together(self, words: list[bytes]) -> None:
        """Encode many words as one text with a mark after each, which takes less time than one by one."""
        size = self.dtype.itemsize
        for k in range(0, len(words), 10_000):
            part = words[k:k + 10_000]
            text = (b" " + _MARK + b" ").join([*part, b""]).decode()
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)
            ends = np.flatnonzero(ids == self.mark) * size
            if len(ends) == len(part):
                data = ids.tobytes()
                self.ids.update((w, data[a:b]) for w, a, b in zip(part, [0, *(ends + size).tolist()], ends.tolist()))
            else:
                self._remember(part)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text and the end id, as bytes of `dtype`."""
        words = [text.split() for text in texts]
        new = set().union(*words)
        if len(self.ids) + len(new) > MEMO_WORDS:
            self.ids.clear()
        new -= self.ids.keys()
        alone = {w for w in new if self.mark is None or _MARK in w}
        self._remember(list(alone))
        self._remember_together(list(new - alone))
        known = self.ids.__getitem__
        return [b"".join(map(known, w)) + self.end for w in words]


def _archive(docs: list[int | None], texts: list[bytes], dtype: np.dtype) -> tuple[bytes, int]:
    rows = np.zeros(len(docs), _ROWS)
    rows["doc"], rows["known"] = [d or 0 for d in docs], [d is not None for d in docs]
    rows["ids"] = [len(t) // dtype.itemsize for t in texts]
    table = zlib.compress(rows.tobytes(), 1)
    blocks = encode_blocks(np.frombuffer(b"".join(texts), dtype))
    return b"".join([MAGIC, bytes([dtype.itemsize]), *blocks, table, struct.pack("<Q", len(table))]), int(rows["ids"].sum())


def _written(batches: Iterable[pa.RecordBatch], folder: str, tokenizer: bytes, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, partition, sequence = WordEncoder(tokenizer, end_id), TaskContext.get().partitionId(), 0
    docs: list[int | None] = []
    texts: list[bytes] = []
    size = 0

    def row() -> pa.RecordBatch:
        data, ids = _archive(docs, texts, encoder.dtype)
        uri = write_new_file(folder, f"tokens-{partition:05d}-{sequence:04d}", data)
        return pa.RecordBatch.from_pydict({"partition": [partition], "sequence": [sequence], "uri": [uri],
                                           "n_docs": [len(docs)], "n_ids": [ids]})

    for rows, data, offsets in text_chunks(batches):
        blob = data.tobytes()
        new = encoder.encode([blob[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())])
        docs += rows.column("doc_id").to_pylist()
        texts += new
        size += sum(map(len, new)) // encoder.dtype.itemsize
        if size >= FILE_IDS:
            yield row()
            docs, texts, size, sequence = [], [], 0, sequence + 1
    if docs:
        yield row()


def write_token_archive(documents: DataFrame, tokenizer: bytes, end_id: int, folder: str,
                        order: tuple[Column, ...] | None = None) -> DataFrame:
    """Write every text's ids under `folder`; returns the manifest, one row per file in order.

    `tokenizer` is the content of a tokenizers JSON file. Documents lie in order of doc_id
    (or of `order`), rows without one first, equal ones by text. A NULL or empty text is just
    the end id. Manifest: file (position), uri, n_docs, n_ids, start (ids in all files before).
    Repeated attempts of a task write new files; the manifest names those that count.
    """
    spark = documents.sparkSession
    ship("storelens.llm.textbytes", "storelens.llm.token_coder", __name__)
    keys = order or (F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.repartitionByRange(parts, *keys).sortWithinPartitions(*keys).select("doc_id", "text")
    files = stored(rows.mapInArrow(lambda b: _written(b, f"{folder}/files", tokenizer, end_id),
                                   "partition long, sequence long, uri string, n_docs long, n_ids long"), f"{folder}/written")
    by_place = Window.orderBy("partition", "sequence")
    before = F.sum("n_ids").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    return files.select(F.row_number().over(by_place).alias("file"), "uri", "n_docs", "n_ids",
                        F.coalesce(before, F.lit(0)).alias("start"))


def read_archive_file(uri: str) -> tuple[np.ndarray, np.ndarray]:
    """(doc table with fields doc, known and ids; all ids in order) of one file."""
    with open_file(uri) as source:
        data = source.read()
    if data[:len(MAGIC)] != MAGIC:
        raise ValueError(f"{uri} is no token archive")
    end = len(data) - 8 - struct.unpack("<Q", data[-8:])[0]
    dtype = np.dtype(f"<u{data[len(MAGIC)]}")
    return np.frombuffer(zlib.decompress(data[end:-8]), _ROWS), decode_blocks(data[len(MAGIC) + 1:end], dtype)


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri, start in zip(batch.column("uri").to_pylist(), batch.column("start").to_pylist()):
            docs, ids = read_archive_file(uri)
            ends = np.cumsum(docs["ids"])
            wide = ids.astype("<u4")
            sums = [zlib.crc32(wide[a:b]) for a, b in zip((ends - docs["ids"]).tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs["doc"], mask=docs["known"] == 0), pa.array(start + ends - docs["ids"]),
                 pa.array(docs["ids"]), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_archive(manifest: DataFrame) -> DataFrame:
    """Decode the files of a manifest: per document its id, start among all ids, length and CRC-32."""
    ship("storelens.llm.token_coder", __name__)
    files = manifest.select("uri", "start")
    parts = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(parts, "uri").mapInArrow(_read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> bytes:
    """The content of a tokenizer file; `folder` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as source:
        return source.read()


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as a token archive in order of doc_id and read it back."""
    folder = run_folder(spark, "token-archive")
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return read_token_archive(write_token_archive(documents, tokenizer_file(), end_id=2, folder=folder))
