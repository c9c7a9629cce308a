"""WARC archives in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own. A bundle ends with a seek
table in a skippable frame, so plain Zstandard tools read the whole file and a reader with
the index (record id to bundle, frame and offset in the frame) fetches single records.
Payloads that occur again are stored once; other records refer to that one.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.storage import open_file, run_folder, ship, stored, write_new_file
from storelens.sources.tables import read_table

FRAME_BYTES, BUNDLE_BYTES = 256 << 10, 64 << 20
#: Numbers of the seekable format: skippable frame, seek table footer.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "record_id long, bundle string, frame long, offset long, size long"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record; a revisit keeps the HTTP head, whose length is that of the payload it leaves out."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Profile": None if refers_to is None else IDENTICAL,
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], int, bytes]:
    """(fields, length of the full payload, payload as stored); ValueError if a response fails its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b": ")[2])
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if fields["WARC-Type"] == "response" and fields["WARC-Payload-Digest"] != f"sha1:{digest}":
        raise ValueError(f"{fields['WARC-Record-ID']} fails its payload digest")
    return fields, size, payload


def _page(urn: str | None) -> int | None:
    return int(urn[10:-1]) if urn and len(urn) > 11 else None


class _Bundle:
    """Frames of one file in the making, and the index of their records."""

    def __init__(self):
        import zstandard

        self.compressor = zstandard.ZstdCompressor(level=3)
        self.frames: list[bytes] = []
        self.sizes: list[int] = []
        self.open: list[bytes] = []
        self.filled = self.total = 0
        self.index: list[tuple[int | None, int, int, int]] = []

    def add(self, page_id: int | None, record: bytes) -> None:
        self.index.append((page_id, len(self.frames), self.filled, len(record)))
        self.open.append(record)
        self.filled += len(record)
        self.total += len(record)
        if self.filled >= FRAME_BYTES:
            self.close_frame()

    def close_frame(self) -> None:
        if self.open:
            self.frames.append(self.compressor.compress(b"".join(self.open)))
            self.sizes.append(self.filled)
            self.open, self.filled = [], 0

    def content(self) -> bytes:
        self.close_frame()
        table = b"".join(struct.pack("<II", len(f), n) for f, n in zip(self.frames, self.sizes))
        table += struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        return b"".join(self.frames) + struct.pack("<II", SKIPPABLE, len(table)) + table


def _written(batches: Iterable[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    bundle = _Bundle()

    def rows() -> pa.RecordBatch:
        uri = write_new_file(folder, "pages.warc.zst", bundle.content())
        ids, frames, offsets, sizes = zip(*bundle.index)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([uri] * len(ids)), *(pa.array(c, pa.int64()) for c in (frames, offsets, sizes))],
            ["record_id", "bundle", "frame", "offset", "size"])

    for batch in batches:
        for row in (r for k in range(0, batch.num_rows, 500) for r in batch.slice(k, 500).to_pylist()):
            bundle.add(row["page_id"], warc_record(row["page_id"], row["url"], (row["html"] or "").encode(),
                                                   row["digest"], row["refers_to"], date))
            if bundle.total >= BUNDLE_BYTES:
                yield rows()
                bundle = _Bundle()
    if bundle.index:
        yield rows()


def write_web_archive(pages: DataFrame, folder: str, min_revisit: int = 1000, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page under `folder`; returns the stored index, one row per record.

    Of equal payloads of `min_revisit` bytes or more, the record with the largest page_id holds the
    payload and the others revisit it; rows that repeat that page_id hold it too. A NULL html is an
    empty payload. Records without page_id have no number; they revisit where they can. The index
    names only files of completed tasks.
    """
    ship(__name__)
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", "html", F.sha1(html.cast("binary")).alias("digest"),
                        F.octet_length(html).alias("bytes"), F.xxhash64(html).alias("check"))
    same = ["digest", "bytes", "check"]
    kept = rows.where(F.col("bytes") >= min_revisit).groupBy(*same).agg(
        F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    refers = F.when(~F.col("kept").eqNullSafe(F.col("page_id")), F.col("kept"))
    records = rows.join(kept, same, "left").select("page_id", "url", "html", "digest", refers.alias("refers_to"))
    return stored(records.mapInArrow(lambda b: _written(b, f"{folder}/bundles", date), _INDEX), f"{folder}/index")


def _frames(uri: str) -> list[tuple[int, int]]:
    """(position, compressed size) of each frame, from the seek table at the end of a bundle."""
    with open_file(uri) as source:
        source.seek(source.size() - 9)
        count, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE:
            raise ValueError(f"{uri} has no seek table")
        source.seek(source.size() - 9 - 8 * count)
        sizes = [size for size, _ in struct.iter_unpack("<II", source.read(8 * count))]
    starts = [0]
    for size in sizes:
        starts.append(starts[-1] + size)
    return list(zip(starts, sizes))


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import zstandard

    unpack, at, frame = zstandard.ZstdDecompressor(), (None, None), b""
    uri, table = None, []
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            if row["bundle"] != uri:
                uri, table = row["bundle"], _frames(row["bundle"])
            if at != (uri, row["frame"]):
                at, (start, size) = (uri, row["frame"]), table[row["frame"]]
                with open_file(uri) as source:
                    source.seek(start)
                    frame = unpack.decompress(source.read(size))
            fields, size, _ = parse_record(frame[row["offset"]:row["offset"] + row["size"]])
            digest = base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
            found.append({"page_id": _page(fields["WARC-Record-ID"]), "payload_bytes": size, "payload_digest": digest,
                          "record_type": fields["WARC-Type"], "refers_to": _page(fields.get("WARC-Refers-To"))})
        yield pa.RecordBatch.from_pylist(found, pa.schema([
            ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
            ("record_type", pa.string()), ("refers_to", pa.int64())]))


def read_web_archive(index: DataFrame) -> DataFrame:
    """Fetch the indexed records: page_id, payload_bytes and payload_digest (of the full payload), record_type, refers_to."""
    ship(__name__)
    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = index.repartition(parts, "bundle", "frame").sortWithinPartitions("bundle", "frame", "offset")
    return placed.mapInArrow(_records, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and read all records back."""
    return read_web_archive(write_web_archive(read_table(spark, tables_dir, "pages"), run_folder(spark, "web-archive")))
