"""Hierarchical language identification.

A first linear support vector machine decides the language family; within it, one machine
per pair of languages separates the close relatives by vote. Texts are read whole, as
counts of letter pairs and triples in UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.storage import shared_object, ship
from storelens.llm.textbytes import text_chunks
from storelens.sources.tables import read_table

#: Families by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
}
UNDETERMINED = "und"
DIMENSIONS = 4096

#: Letters and bytes beyond ASCII keep their code, A-Z folded; all else is a gap.
_LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256)], np.uint32)


def letter_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: square roots of hashed letter-pair and letter-triple shares, of length 1."""
    texts = len(offsets) - 1
    codes = np.concatenate((_LETTERS[data], np.full(2, 32, np.uint32)))
    row = np.repeat(np.arange(texts, dtype=np.int64) * DIMENSIONS, np.diff(offsets))
    first, second, third = codes[:-2], codes[1:-1].copy(), codes[2:].copy()
    # A gap follows each text, so its last letters form no pair or triple with the next text.
    ends = offsets[1:]
    second[ends[ends > 0] - 1] = third[ends[ends > 0] - 1] = third[ends[ends > 1] - 2] = 32
    pairs = first << np.uint32(8) | second
    triples = pairs << np.uint32(8) | third
    solid = (first != 32) | (second != 32)
    counts = np.zeros(texts * DIMENSIONS)
    for grams, salt in ((pairs, 0x9E3779B1), (triples, 0x85EBCA6B)):
        slot = (grams * np.uint32(salt)) >> np.uint32(20)
        counts += np.bincount((row + slot)[solid], minlength=texts * DIMENSIONS)
    counts = np.sqrt(counts.reshape(texts, DIMENSIONS))
    return counts / np.maximum(np.sqrt((counts ** 2).sum(axis=1, keepdims=True)), 1e-12)


def fit_machine(rows: np.ndarray, sign: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights (last: bias) of a linear machine with squared hinge loss, classes weighted alike.

    `rows` are features of length 1 followed by a one for the bias.
    """
    weight = np.where(sign > 0, 0.5 / max((sign > 0).sum(), 1), 0.5 / max((sign < 0).sum(), 1)).astype(rows.dtype)
    rate = 1 / (4 + penalty)  # weights add up to 1 and squared rows to 2, so the loss curves by 4 at most
    best = ahead = np.zeros(rows.shape[1], rows.dtype)
    for step in range(steps):
        slack = np.maximum(0, 1 - sign * (rows @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * rows.T @ (weight * sign * slack))
        ahead, best = new + step / (step + 3) * (new - best), new
    return best


class LanguageModel:
    """Pairwise machines over families and over the languages of each family."""

    def __init__(self, rows: np.ndarray, languages: list[str], families: dict[str, tuple[str, ...]]):
        family_of = {code: name for name, codes in families.items() for code in codes}
        known = sorted(set(languages))
        label = np.array(languages)
        family = np.array([family_of.get(x, x) for x in languages])
        self.members = {name: [x for x in known if family_of.get(x, x) == name] for name in sorted(set(family))}
        self.machines = {pair: self._machine(rows, family, pair) for pair in combinations(self.members, 2)}
        for codes in self.members.values():
            self.machines |= {pair: self._machine(rows, label, pair) for pair in combinations(codes, 2)}

    @staticmethod
    def _machine(rows: np.ndarray, label: np.ndarray, pair: tuple[str, str]) -> np.ndarray:
        use = np.isin(label, pair)
        return fit_machine(rows[use], np.where(label[use] == pair[0], 1, -1).astype(rows.dtype))

    def _vote(self, rows: np.ndarray, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Index of the winner in `names`, and its least chance against any other."""
        votes, least = np.zeros((len(rows), len(names))), np.ones((len(rows), len(names)))
        for i, j in combinations(range(len(names)), 2):
            machine = self.machines[names[i], names[j]]
            chance = 1 / (1 + np.exp(-4 * np.clip(rows @ machine[:-1] + machine[-1], -9, 9)))
            for k, p in ((i, chance), (j, 1 - chance)):
                votes[:, k] += (p > 0.5) + 1e-3 * p
                least[:, k] = np.minimum(least[:, k], p)
        best = votes.argmax(axis=1)
        return best, least[np.arange(len(rows)), best]

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        names = list(self.members)
        family, score = self._vote(rows, names)
        language = np.empty(len(rows), object)
        for k, name in enumerate(names):
            here = np.flatnonzero(family == k)
            best, sure = self._vote(rows[here], self.members[name])
            language[here] = np.array(self.members[name], object)[best]
            score[here] *= sure
        return language, score


def _runs(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The rows in short runs, as the features of a text take 32 KB however short it is."""
    return (batch.slice(k, rows) for batch in batches for k in range(0, batch.num_rows, rows))


def _feature_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_chunks(_runs(batches)):
        values = letter_features(data, offsets).astype(np.float32)
        yield pa.RecordBatch.from_arrays([rows.column("lang"), pa.array([v.tobytes() for v in values], pa.binary())],
                                         ["lang", "features"])


def _predicted(batches: Iterable[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_chunks(_runs(batches)):
        language, score = model.predict(letter_features(data, offsets))
        yield pa.RecordBatch.from_arrays(
            [*rows.columns, pa.array(language, pa.string()), pa.array(score)],
            [*rows.schema.names, "lang_pred", "score"])


def has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def train_language_model(labelled: DataFrame, per_language: int = 400,
                         families: dict[str, tuple[str, ...]] = FAMILIES) -> LanguageModel | None:
    """Fit the machines on `per_language` different texts of each language, or all if it has fewer.

    They are chosen by a hash of the text, and copies count as one text. `labelled` needs text
    and lang; rows without a lang or without a letter are left out. None when nothing is left.
    Only the sample's features reach the driver.
    """
    ship("storelens.llm.textbytes", __name__)
    usable = labelled.where(F.col("lang").isNotNull() & has_letter()).select("text", "lang", F.xxhash64("text").alias("draw"))
    counts = {r["lang"]: r["texts"] for r in usable.groupBy("lang").agg(F.approx_count_distinct("draw").alias("texts")).collect()}
    if not counts:
        return None
    # Twice as many texts as needed are drawn, as counts are close but not exact; the lowest hashes stay.
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, 2 * (per_language + 10) / n)])
    drawn = usable.where(F.col("draw") / 2.0 ** 64 + 0.5 < share[F.col("lang")]).distinct()
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    chosen = drawn.withColumn("place", place).where(F.col("place") <= per_language).select("text", "lang")
    sample = chosen.mapInArrow(_feature_rows, "lang string, features binary").collect()
    sample.sort(key=lambda r: (r.lang, r.features))
    languages, rows = [r.lang for r in sample], np.ones((len(sample), DIMENSIONS + 1), np.float32)
    for k in range(len(rows))[::-1]:  # each row leaves the sample as it is copied
        rows[k, :-1] = np.frombuffer(sample.pop().features, np.float32)
    return LanguageModel(rows, languages, families)


def identify_language(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """`documents` with lang_pred and score (0 to 1), decided from the text alone.

    A NULL text or one without a letter is `und` with score 0, as is any text when there is
    no model. Columns of documents called lang_pred or score are replaced.
    """
    ship("storelens.llm.textbytes", __name__)
    rows = documents.drop("lang_pred", "score")
    if model is None:
        return rows.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    shared = shared_object(documents.sparkSession, model)
    schema = rows.withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)}).schema
    found = rows.mapInArrow(lambda b: _predicted(b, shared()), schema)
    return found.withColumns({"lang_pred": F.when(has_letter(), F.col("lang_pred")).otherwise(UNDETERMINED),
                              "score": F.when(has_letter(), F.col("score")).otherwise(0.0)})


def held_out() -> Column:
    """Whether a document is kept from training: a quarter of them, by checksum of the doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, with a held-out quarter to measure accuracy on."""
    documents = read_table(spark, tables_dir, "documents")
    model = train_language_model(documents.where(~held_out()))
    return identify_language(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
