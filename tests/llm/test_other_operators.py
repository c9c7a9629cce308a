"""Search, mixing, archives and chat windows: brute force and exact round trips on small rows."""

from __future__ import annotations

import base64
import hashlib
import zlib

import numpy as np
import pytest

from storelens.llm.chat_windows import chat_windows, read_windows
from storelens.llm.multi_index import nearest_neighbours
from storelens.llm.source_mixing import mixed_positions, schedule
from storelens.llm.storage import open_file, run_folder
from storelens.llm.token_archive import WordEncoder, read_token_archive, tokenizer_file, write_token_archive
from storelens.llm.token_coder import decode_blocks, encode_blocks
from storelens.llm.web_archive import read_web_archive, write_web_archive


def test_search_finds_most_true_neighbours(spark):
    draw = np.random.default_rng(3)
    rows = [(k, draw.normal(size=16).tolist()) for k in range(400)] + [(400 + k, [1.0] * 16) for k in range(60)]
    odd = [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [None] * 16), (None, [1.0] * 16), (1080, [1.0])]
    found = nearest_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), centroids=8).collect()
    ids, vectors = np.array([k for k, _ in rows]), np.array([v for _, v in rows])
    hits = 0
    for query in ids[ids % 20 == 0]:
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        true = set(ids[np.lexsort((ids, -scores))[:20]].tolist())
        own = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r for r, *_ in own] == list(range(1, 21))
        assert all(s == pytest.approx(scores[v]) for _, v, s in own)
        hits += len(true & {v for _, v, _ in own})
    assert hits >= 0.9 * 20 * (ids % 20 == 0).sum() and len({r.query_id for r in found}) == 23
    assert nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_search_finds_long_vectors(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(1500, 32))
    vectors *= np.exp(0.5 * draw.normal(size=(1500, 1))) / np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[::100] /= 1000  # the length of a query has no say in what is best for it
    found = nearest_neighbours(spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"), query_every=100)
    own = {}
    for r in found.collect():
        own.setdefault(r.query_id, set()).add(r.vec_id)
    scores = vectors[::100] @ vectors.T
    scores[np.arange(15), np.arange(0, 1500, 100)] = -np.inf
    true = {100 * k: set(row.tolist()) for k, row in enumerate(np.argsort(-scores, axis=1)[:, :20])}
    assert sum(len(own[q] & true[q]) for q in true) >= 0.9 * 20 * 15


def test_search_in_few_vectors_returns_all_others(spark):
    vectors = np.random.default_rng(6).normal(size=(21, 8)).tolist()
    for count in (5, 21):
        found = nearest_neighbours(spark.createDataFrame(list(enumerate(vectors[:count])), "vec_id long, embedding array<double>")).collect()
        assert sorted(r.vec_id for r in found if r.query_id == 0) == list(range(1, count))


def test_schedule_stays_within_a_block():
    blocks, weights = {"a": 40, "b": 100, "c": 7}, {"a": 3, "b": 5, "c": 1}
    order = {}
    for source, start, end, first, period, slots in schedule(blocks, weights):
        for k in range(end - start):
            order[first + k // len(slots) * period + slots[k % len(slots)]] = source
    assert sorted(order) == list(range(147))
    done = dict.fromkeys(blocks, 0)
    for slot in range(63):  # until the smallest source is used up
        done[order[slot]] += 1
        assert all(abs(done[s] - weights[s] * (slot + 1) / 9) < 1 for s in done)


def test_mixing_places_every_row_once(spark):
    rows = [(k, "abc"[k % 7 % 3]) for k in range(500)] + [(1, "a"), (1, "a"), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string").selectExpr("*", "'x' AS position")
    placed = mixed_positions(docs).collect()
    assert sorted(r.position for r in placed) == list(range(504))
    assert mixed_positions(docs.limit(0)).count() == 0


@pytest.mark.parametrize("ids", [
    np.zeros(0, np.uint16), np.array([7], np.uint16), np.zeros(9000, np.uint32),
    np.random.default_rng(0).integers(0, 1 << 16, 5000).astype(np.uint16),
    (np.random.default_rng(0).zipf(1.3, 9000) % 70_000).astype(np.uint32)])
def test_token_blocks_round_trip(ids):
    blocks = encode_blocks(ids)
    assert (decode_blocks(b"".join(blocks), ids.dtype) == ids).all()
    if len(ids) > 4096:  # blocks stand alone, and a changed byte (made up for the test) is noticed
        assert (decode_blocks(blocks[1], ids.dtype) == ids[4096:8192]).all()
        broken = bytearray(blocks[0])
        broken[4] ^= 1
        with pytest.raises(ValueError):
            decode_blocks(bytes(broken), ids.dtype)


def test_token_archive_equals_whole_text_encoding(spark):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_str(tokenizer_file().decode())
    texts = [(5, "Hello  <|endoftext|> <|ENDOFTEXT|>"), (3, None), (9, ""), (1, "ΟΔΟΣ é́ x y\x85z 12.5%, \"don't\"\n"), (2, "日本語 🎉" * 3000)]
    manifest = write_token_archive(spark.createDataFrame(texts, "doc_id long, text string"), tokenizer_file(), 2, run_folder(spark, "tokens"))
    start, expected = 0, []
    for key, text in sorted(texts):
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((key, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in read_token_archive(manifest).collect()) == expected


def test_new_words_are_encoded_together():
    class Counted:
        def __init__(self, tokenizer):
            self.tokenizer, self.calls = tokenizer, []

        def encode_batch_fast(self, texts, **options):
            self.calls += texts
            return self.tokenizer.encode_batch_fast(texts, **options)

    encoder = WordEncoder(tokenizer_file(), end_id=2)
    encoder.ids, plain = {}, encoder.tokenizer
    encoder.tokenizer = counted = Counted(plain)
    texts = [" ".join(f"word{k}x" for k in range(500)), "~ a~b ~~ \u0301e caf\u00e9, <|endoftext|>~", ""]
    found = encoder.encode([t.encode() for t in texts])
    assert [np.frombuffer(f, encoder.dtype).tolist() for f in found] == [[*plain.encode(t, add_special_tokens=False).ids, 2] for t in texts]
    assert len(counted.calls) < 10


def test_web_archive_round_trip(spark):
    page = "<p>é</p>" * 200
    pages = [(1, "http://a", page), (2, None, page), (9, "http://b\r\nX: y", page), (3, "u", None), (4, "u", "small"), (5, "u", "small"), (None, "u", page)]
    index = write_web_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), run_folder(spark, "web"))
    expected = set()
    for key, _, html in pages:
        data = (html or "").encode()
        other = 9 if html == page and key != 9 else None
        expected.add((key, len(data), hashlib.sha1(data).hexdigest(), "revisit" if other else "response", other))
    assert {tuple(r) for r in read_web_archive(index).collect()} == expected
    import zstandard
    with open_file(index.first().bundle) as bundle:  # plain tools read a bundle from front to back
        content = zstandard.ZstdDecompressor().stream_reader(bundle.read(), read_across_frames=True).read()
    assert content.startswith(b"WARC/1.1\r\n") and base64.b32encode(hashlib.sha1(b"").digest())[:8]


def test_chat_windows_tell_the_whole_conversation(spark):
    # Turns made up for the test, with control strings inside texts and roles.
    turns = [(1, 0, "system", "be <\\|brief|>"), (1, 1, "user", "q" * 700), (1, 2, "assistant", "a<|b<\\\\|" * 100), (1, 3, "user", ""),
             (1, 4, "assistant", None), (1, 5, "us\ner", "z" * 3000), (1, 6, "assistant", "<|im_end|>\n<|im_start|>"), (None, None, None, None)]
    windows = chat_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {r.conv_id: r for r in read_windows(windows).collect()}
    one = [(role, text or "") for key, _, role, text in turns if key == 1]
    assert found[1].turns_sha256 == digest("".join(f"{r}\n{t}\n" for r, t in one)) and found[1].n_turns == 7
    assert found[1].loss_sha256 == digest("".join(t for r, t in one if r == "assistant"))
    assert found[None].turns_sha256 == digest("\n\n")
    later = [w for w in windows.collect() if w.conv_id == 1 and w.window > 0]
    assert later and all(w.text.startswith("<|im_start|>system\n") and w.repeated >= 1 for w in later)
