"""A training corpus from the documents table, in five stages.

Each stage takes the documents that the stage before it kept, written as Parquet in between,
so a lost executor or a stopped job costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.decontamination import without_benchmark_text
from storelens.llm.language_id import UNDETERMINED, has_letter, identify_language, train_language_model
from storelens.llm.near_duplicates import near_duplicates
from storelens.llm.source_mixing import mixed_positions
from storelens.llm.storage import run_folder, stored
from storelens.llm.token_archive import read_token_archive, tokenizer_file, write_token_archive
from storelens.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter; a missing lang becomes the predicted one, or stays missing if no text has one."""
    found = identify_language(docs.where(has_letter()), train_language_model(docs))
    predicted = F.nullif(F.col("lang_pred"), F.lit(UNDETERMINED))
    return found.withColumn("lang", F.coalesce("lang", predicted)).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest doc_id.

    Rows are told apart by their place in the stored files, so rows that share a doc_id or have none count singly.
    """
    if not docs.inputFiles():
        docs = stored(docs, run_folder(spark, "corpus-rows"))
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    groups = near_duplicates(docs.select(place.alias("doc_id"), "text")).select(F.col("doc_id").alias("place"), "component_id")
    # Of rows with equal doc_ids, the content decides before the place does, so each run keeps the same.
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64(*docs.columns), place.alias("place"))
    kept = docs.select(place.alias("place"), rank.alias("rank")).join(groups, "place").groupBy("component_id").agg(
        F.min("rank").alias("first")).select(F.col("first.place").alias("kept"))
    return docs.select("*", place.alias("kept")).join(kept, "kept", "left_semi").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten words or more of a benchmark item."""
    return without_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put all documents in the order of the mix: any stretch of the files has the sources' target shares."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return mixed_positions(docs).repartitionByRange(parts, "position").sortWithinPartitions("position").select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents' token ids in the order in which the files hold them, and read them back."""
    stored_order = None
    if docs.inputFiles():
        docs = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
        stored_order = F.col("file"), F.col("row")
    manifest = write_token_archive(docs, tokenizer_file(), end_id=2, folder=run_folder(spark, "corpus-tokens"), order=stored_order)
    return read_token_archive(manifest)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of `sf_dir`; returns each document's place in the token archive."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"{folder}/stage-{number}")
    return docs
