"""Text operators against plain Python over small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from storelens.llm.decontamination import benchmark_hits, cut_benchmark_text, without_benchmark_text
from storelens.llm.language_id import identify_language, letter_features, train_language_model
from storelens.llm.near_duplicates import near_duplicates
from storelens.llm.repeated_text import _runs, without_repeats
from storelens.llm.secret_scan import find_secrets
from storelens.llm.storage import run_folder

SCHEMA = "doc_id long, text string, source string, class_id long, row long, spans string"


def table(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, f"s{k % 3}", 7, 7, "x") for k, t in texts], SCHEMA)


def words(count, seed, letters="abcdefg"):
    draw = random.Random(seed)
    return ["".join(draw.choices(letters, k=5)) for _ in range(count)]


def test_near_duplicates_match_all_pairs(spark):
    base = words(60, 1)
    texts = [(1, None), (2, ""), (3, " \n "), (4, "One two"), (5, "one\tTWO"), (6, " ".join(base)), (7, " ".join(base).upper())]
    for k in range(12):  # a chain of edits: neighbours link, ends may not
        texts.append((10 + k, " ".join(base[k:] + words(k, 2))))
    texts += [(40 + k, " ".join(words(30, 50 + k) + base[:9])) for k in range(20)]
    sets = {}
    for k, text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[k] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    component = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = near_duplicates(table(spark, texts)).collect()
    assert {tuple(r) for r in found} == {(k, len(s), component[k]) for k, s in sets.items()}
    assert len(set(component.values())) < len(sets) - 8


@pytest.mark.parametrize("items, expected", [
    ([(1, "b c"), (2, "x y x"), (3, None), (4, "..."), (1, "b c")], {1: (2, [1]), 4: (5, [2]), 5: (2, [1])}),
    ([(1, " ".join("abcdefghijk")), (2, "Q " + " ".join("bcdefghijk"))], {5: (11, [1, 2])}),
])
def test_benchmark_windows(spark, items, expected):
    texts = [(1, "a B, c. d"), (2, None), (3, ""), (4, "x y x y x"), (5, "a b c d e f g h i j k")]
    rows = benchmark_hits(table(spark, texts), spark.createDataFrame(items, "item_id long, text string"), block_chars=12).collect()
    hits = {r.doc_id: (len({k for s in r.spans for k in range(s["first"], s["last"] + 1)}), r["items"]) for r in rows if r.spans}
    assert hits == expected
    kept = without_benchmark_text(table(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id for r in kept.collect()} == ({1, 2, 3, 4} if 2 in expected.get(5, (0, []))[1] else {1, 2, 3, 4, 5})


def test_benchmark_spans_are_cut_out(spark):
    item = "Why do 12 ducks, é and ß, swim in one long row?"
    rest = " ".join(words(30, 3))
    texts = [(1, f"«Ü» {rest}: {item.replace("ducks", "DUCKS")} {rest} {item}"), (2, "so: blue sky!"), (3, f"{rest} blue sky"), (4, None), (5, ""), (6, item)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    items = spark.createDataFrame([(1, item.replace("ß", "SS")), (2, item), (3, "Blue sky")], "item_id long, text string")
    found = dict(tuple(r) for r in cut_benchmark_text(documents, items).collect())
    assert found == {1: f"«Ü» {rest}: ? {rest} ?", 2: "so: !", 3: f"{rest} blue sky", 4: None, 5: "", 6: "?"}


def test_repeated_strings_match_every_window(spark):
    draw, size = random.Random(1), 400
    text = lambda n: "".join(draw.choices("abcdeé fg", k=n))
    short, long = text(350), text(700)
    texts = [(1, None), (2, ""), (3, "a" * 1500), (4, "ab" * 900), (5, long), (6, f"x{long}y"), (7, text(50) + short + text(50)),
             (8, text(60) + short + text(20)), (9, long[:450] + text(100) + long[100:600]), (10, long), (12, "c" * 399)]
    count = Counter(b[k:k + size] for _, t in texts for b in [(t or "").encode()] for k in range(len(b) - size + 1))
    expected = set()
    for key, t in texts:
        b = (t or "").encode()
        gone = {i for k in range(len(b) - size + 1) if count[b[k:k + size]] > 1 for i in range(k, k + size)}
        runs = sum(i - 1 not in gone for i in gone)
        rest = hashlib.sha256(bytes(x for i, x in enumerate(b) if i not in gone)).hexdigest()
        expected.add((key, len(b), len(gone), runs, rest))
    assert {tuple(r)[:5] for r in without_repeats(table(spark, texts)).collect()} == expected


def test_secrets_with_positions(spark):
    # All credentials here are made up for the test.
    live = "Zx9Kq2Lm7Np4Rt8Vw3Yb"
    texts = [(0, f"é token = '{'ab12' * 7}' and AKIA{'Q7' * 8}"), (1, f"see {live} here"), (2, "Password: short token: token : abcdefgh"),
             (3, None), (4, ""), (5, "AKIA123")]
    texts += [(k, "api_key=EXAMPLEKEY1") for k in range(6, 12)]
    found = {r.doc_id: r for r in find_secrets(table(spark, texts), run_folder(spark, "secrets")).collect()}
    assert found[0].spans == "assign:2:39,hex:11:39,access:45:65"
    assert found[1].spans == "owned:4:24" and found[1].n_live == 1
    assert (found[2].n_assign, found[3].spans, found[4].spans, found[5].spans) == (0, "", "", "")
    assert found[6].n_copied == 1 and found[6].n_live == 0
    assert found[3].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_each_secret_is_live_or_copied(spark):
    # All credentials here are made up for the test.
    live, example = "Zx9Kq2Lm7Np4Rt8Vw3Yb", "Ab1Cd2Ef3Gh4Ij5Kl6Mn"
    texts = [(k, f"see {live} here", f"s{k % 2}") for k in range(12)] + [(k, f"page {k} has {example}", "docs") for k in range(20, 40)]
    documents = spark.createDataFrame(texts, "doc_id long, text string, source string")
    found = {r.doc_id: (r.spans, r.n_live, r.n_copied) for r in find_secrets(documents, run_folder(spark, "secrets")).collect()}
    assert found == {k: ("owned:4:24", 1, 0) if k < 12 else ("", 0, 1) for k, *_ in texts}


def test_languages_of_two_families(spark):
    syllables = {"en": ["the", "ing", "wh"], "de": ["sch", "ung", "ß"], "fr": ["eau", "eux", "é"], "xx": ["qz", "zzq", "q"]}
    text = lambda lang, k: " ".join("".join(random.Random(f"{lang}{k}{j}").choices(syllables[lang], k=3)) for j in range(12))
    rows = [(k, text(lang, k), lang) for lang in syllables for k in range(60)]
    model = train_language_model(spark.createDataFrame(rows[::2] + [(0, None, "en"), (0, "12", "fr"), (0, "a", None)], "doc_id long, text string, lang string"))
    found = identify_language(spark.createDataFrame(rows[1::2], "doc_id long, text string, lang string"), model).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found) and all(0 <= r.score <= 1 for r in found)
    odd = identify_language(table(spark, [(1, None), (2, ""), (3, "1 2"), (4, "x" * 100_000)]), model).collect()
    assert [r.lang_pred == "und" for r in sorted(odd, key=lambda r: r.doc_id)] == [True, True, True, False]
    assert train_language_model(spark.createDataFrame([], "text string, lang string")) is None


def test_copies_count_once_in_training(spark):
    copied = next(t for t in (f"qzz {k} zzq" for k in range(100)) if spark.range(1).selectExpr(f"xxhash64('{t}') > 0").first()[0])
    rows = [(copied, "xx")] * 3000 + [(" ".join(words(5, k)), "en") for k in range(300)]
    model = train_language_model(spark.createDataFrame(rows, "text string, lang string"), per_language=50)
    assert sorted(x for members in model.members.values() for x in members) == ["en", "xx"]


def test_letters_do_not_reach_the_next_text():
    texts = [b"a", b"", b"one", b"two", b"", b"x"]
    together = letter_features(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    for row, text in zip(together, texts):
        assert (row == letter_features(np.frombuffer(text, np.uint8), np.array([0, len(text)]))[0]).all()


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates(none).count() == without_repeats(none).count() == benchmark_hits(none, items).count() == 0
    assert find_secrets(none, run_folder(spark, "secrets")).count() == 0


def test_repeats_are_sought_in_bounded_memory():
    text = np.random.default_rng(5).integers(97, 123, 1000, np.uint8).tobytes().decode()
    batch = pa.RecordBatch.from_pydict({"row": list(range(4000)), "text": [text] * 4000})
    tracemalloc.start()
    try:
        found = sum(runs.num_rows for runs in _runs([batch], 400, 128))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found >= 4000 and peak < 100e6
