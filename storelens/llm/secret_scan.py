"""Secrets in texts, weighed by how widely the corpus copies them.

Patterns find credentials. A long random-looking token counts too if it is live-looking. A
value that many owners share, or that one owner repeats in many different texts, is an example
from documentation; any other is live. All of it is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.storage import run_folder, stored
from storelens.sources.tables import read_table

#: Kind: (pattern, group with the value, least length of the value). A pattern may match more than is kept.
PATTERNS = {
    "assign": ("(?i)(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    "access": ("AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": ("[0-9a-f]{24,}", 0, 24),
    "owned": ("[A-Za-z0-9_+=-]{20,}", 0, 20),
}
BASE = ("assign", "access", "hex")
SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


#: Lists are worked on in pieces of this length: each append copies a list, and a text may have any number of matches.
PIECE = 128


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value worked out once, however often a function inside refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _in_pieces(values: Column) -> Column:
    last = F.greatest(F.size(values) - 1, F.lit(0))
    return F.transform(F.sequence(F.lit(0), F.floor(last / PIECE).cast("int")), lambda i: F.slice(values, i * PIECE + 1, PIECE))


def _spans(kind: str) -> Column:
    """Matches left to right: kind number, start and end in code points, hash of the value."""
    pattern, group, least = PATTERNS[kind]
    text = F.col("text")
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    # Before each match lie the gaps between matches, and the matches before it.
    parts = F.arrays_zip(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)).alias("gap"),
                         matches.alias("match"), values.alias("value"))
    empty = F.array().cast(SPANS)

    def span(start: Column, end: Column, value: Column) -> Column:
        return F.struct(start.alias("start"), F.lit(list(PATTERNS).index(kind)).alias("kind"), end.alias("end"), value.alias("value"))

    def within(piece: Column) -> Column:
        """Length of a piece, and its spans counted from its start."""
        return F.aggregate(piece, F.struct(F.lit(0).alias("at"), empty.alias("spans")), lambda seen, p: F.struct(
            (seen["at"] + F.length(p["gap"]) + F.length(p["match"])).alias("at"),
            F.when(F.length(p["value"]) >= least, F.concat(seen["spans"], F.array(span(
                seen["at"] + F.length(p["gap"]), seen["at"] + F.length(p["gap"]) + F.length(p["match"]), p["value"]))))
            .otherwise(seen["spans"]).alias("spans")))

    found = F.aggregate(
        F.transform(_with(parts, _in_pieces), within),
        F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("groups")),
        lambda seen, piece: F.struct((seen["at"] + piece["at"]).alias("at"), F.concat(seen["groups"], F.array(F.transform(
            piece["spans"], lambda s: span(seen["at"] + s["start"], seen["at"] + s["end"], s["value"])))).alias("groups")),
        lambda seen: F.flatten(seen["groups"]))
    return F.when(text.rlike(pattern), found).otherwise(empty)


def _clear_of(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others."""
    blocks = F.transform(_in_pieces(others), lambda piece: F.struct(
        F.coalesce(F.array_min(F.transform(piece, lambda s: s["start"])), F.lit(0)).alias("first"),
        F.coalesce(F.array_max(F.transform(piece, lambda s: s["end"])), F.lit(0)).alias("last"), piece.alias("spans")))
    overlap = lambda s, b: (b["start"] < s["end"]) & (s["start"] < b["end"])
    return _with(blocks, lambda known: F.filter(spans, lambda s: ~F.exists(
        known, lambda b: (b["first"] < s["end"]) & (s["start"] < b["last"]) & F.exists(b["spans"], lambda o: overlap(s, o)))))


def _random_looking(value: Column) -> Column:
    return value.rlike("[A-Z]") & value.rlike("[a-z]") & value.rlike("[0-9].*[0-9].*[0-9]")


def _of_kind(kind: str) -> Column:
    return F.filter("spans", lambda s: s["kind"] == list(PATTERNS).index(kind))


def _listed(spans: Column) -> Column:
    """kind:start:end of each span in order, comma-joined."""
    names = F.array(*[F.lit(kind) for kind in PATTERNS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(documents: DataFrame, folder: str, copied_by: int = 3, repeated_in: int = 10) -> DataFrame:
    """Per document: doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_live, n_copied.

    A source is an owner. `spans` lists the pattern matches and, as `owned`, tokens of 20 or more
    characters in mixed case with digits that overlap none of them and are live. n_copied counts
    values that `copied_by` owners or `repeated_in` different texts have, n_live all others. Copies
    of a text count as one text, so a copied document leaves its secrets live. NULL texts have none; a NULL source is an owner like any other. Repeated rows each return; other columns are
    ignored. The spans are kept under `folder`, so texts are read once.
    """
    spans = F.concat(*[_spans(kind) for kind in PATTERNS])
    row = F.xxhash64("doc_id", "source", "text")
    owned = list(PATTERNS).index("owned")
    found = documents.select("doc_id", row.alias("row"), F.coalesce("source", F.lit("")).alias("owner"),
                             F.xxhash64("text").alias("content"),
                             F.coalesce(spans, F.array()).alias("all"))
    base = F.filter("all", lambda s: s["kind"] < owned)
    tokens = F.filter("all", lambda s: (s["kind"] == owned) & _random_looking(s["value"]))
    hashed = _with(base, lambda known: F.transform(F.concat(known, _clear_of(tokens, known)), lambda s: F.struct(
        s["start"], s["kind"], s["end"], F.xxhash64(s["value"]).alias("value"))))
    found = stored(found.select("doc_id", "row", "owner", "content", hashed.alias("spans")), f"{folder}/spans")

    values = found.select("row", "owner", "content", F.explode("spans").alias("span"))
    spread = values.groupBy(F.col("span.value").alias("value")).agg(
        ((F.count_distinct("owner") >= copied_by) | (F.count_distinct("content") >= repeated_in)).alias("copied"))
    weighed = values.select("row", "span", F.col("span.value").alias("value")).join(spread, "value").groupBy("row").agg(
        F.collect_set(F.struct("span", "copied")).alias("weighed"))
    rows = found.join(weighed, "row", "left").withColumn("weighed", F.coalesce("weighed", F.array()))
    base = F.filter("spans", lambda s: s["kind"] < owned)
    live = F.transform(F.filter("weighed", lambda w: (w["span"]["kind"] == owned) & ~w["copied"]), lambda w: w["span"])
    return rows.select(
        "doc_id", *[F.size(_of_kind(kind)).cast("long").alias(f"n_{kind}")
                    for kind in BASE],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.concat(base, live)).alias("spans"),
        F.size(F.filter("weighed", lambda w: ~w["copied"])).cast("long").alias("n_live"),
        F.size(F.filter("weighed", lambda w: w["copied"])).cast("long").alias("n_copied"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document."""
    return find_secrets(read_table(spark, tables_dir, "documents"), run_folder(spark, "secrets"))
