"""Mixing sources to target weights by Pfair scheduling.

Each source's documents are cut into blocks. With a weight of w blocks in D, block j of a
source is released at slot floor(j D / w) and due by slot ceil((j + 1) D / w); taking the
released block with the earliest deadline keeps every source less than one block from its
share at any point. That schedule repeats every D slots, so one period is worked out and
every block's slot follows by arithmetic, without a pass over the blocks.

When a source runs out the others go on in proportion, in a new phase. No document is
dropped or repeated.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.sources.tables import read_table

SHARD_ROWS, MAX_SHARDS = 500, 4096


def pfair_period(weights: dict[str, int]) -> dict[str, list[int]]:
    """The slots of each source's blocks in one period of sum(weights) slots."""
    period = sum(weights.values())
    slots: dict[str, list[int]] = {name: [] for name in weights}
    waiting = [(0, name) for name in sorted(weights)]
    ready: list[tuple[int, str]] = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            name = heapq.heappop(waiting)[1]
            heapq.heappush(ready, (-(-(len(slots[name]) + 1) * period // weights[name]), name))
        name = heapq.heappop(ready)[1]
        slots[name].append(slot)
        if len(slots[name]) < weights[name]:
            heapq.heappush(waiting, (len(slots[name]) * period // weights[name], name))
    return slots


def schedule(blocks: dict[str, int], weights: dict[str, int]) -> list[tuple[str, int, int, int, int, list[int]]]:
    """Phases until every source is used up: (source, first block, end block, first slot, period, slots)."""
    done, start, rows = dict.fromkeys(blocks, 0), 0, []
    while active := {s: weights[s] for s in blocks if done[s] < blocks[s]}:
        common = math.gcd(*active.values())
        active = {s: w // common for s, w in active.items()}
        period, slots = sum(active.values()), pfair_period(active)
        # The phase ends with the slot that uses up the first source.
        length = min((blocks[s] - done[s] - 1) // w * period + slots[s][(blocks[s] - done[s] - 1) % w] + 1
                     for s, w in active.items())
        for s, w in active.items():
            took = length // period * w + sum(t < length % period for t in slots[s])
            if took:
                rows.append((s, done[s], done[s] + took, start, period, slots[s]))
            done[s] += took
        start += length
    return rows


def target_weights(sizes: dict[str, int], temperature: float, parts: int) -> dict[str, int]:
    """Weights in about `parts` parts, in proportion to size ** temperature; at least one part each."""
    scaled = {s: n ** temperature for s, n in sizes.items()}
    total = sum(scaled.values())
    return {s: max(1, round(parts * v / total)) for s, v in scaled.items()}


def mixed_positions(documents: DataFrame, weights: dict[str, int] | None = None, block_docs: int = 16,
                    temperature: float = 0.5, parts: int = 1000) -> DataFrame:
    """`documents` with block (within the source), slot (of the schedule) and position (from 0, all rows).

    `weights` gives whole-number weights by source; a source it lacks has weight 1. Without it,
    weights follow the sources' numbers of documents to the power `temperature`. A NULL source
    is a source like any other. Within a source, documents follow in a fixed scattered order;
    repeated rows each keep a place. Columns called block, slot or position are replaced.
    """
    spark = documents.sparkSession
    rows = documents.drop("block", "slot", "position")
    source = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    sizes = {r["source"]: r["count"] for r in rows.groupBy(source.alias("source")).count().collect()}
    if not sizes:
        return rows.withColumns({c: F.lit(0).cast("long") for c in ("block", "slot", "position")})
    chosen = (target_weights(sizes, temperature, parts) if weights is None
              else {s: weights.get(s[1:], 1) if s else 1 for s in sizes})
    plan = schedule({s: -(-n // block_docs) for s, n in sizes.items()}, chosen)

    # A source is numbered shard by shard; each shard starts where the ones before it end.
    shards = min(MAX_SHARDS, 1 + sum(sizes.values()) // SHARD_ROWS)
    key, tie = F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.xxhash64(*rows.columns)
    placed = rows.withColumns({"_source": source, "_shard": F.pmod(F.xxhash64(key), F.lit(shards)), "_tie": tie})
    in_source = Window.partitionBy("_source").orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_source", "_shard").count().select(
        "_source", "_shard", F.coalesce(F.sum("count").over(in_source), F.lit(0)).alias("_start"))
    in_shard = Window.partitionBy("_source", "_shard").orderBy("doc_id", "_tie")
    ranked = placed.withColumn("_row", F.row_number().over(in_shard) - 1).join(starts, ["_source", "_shard"])
    ranked = ranked.withColumn("_row", F.col("_row") + F.col("_start")).withColumn(
        "block", F.floor(F.col("_row") / block_docs))

    # A source's last block may be short. It is the last of its phase, so later phases start that much earlier.
    gaps = [(first, -sizes[s] % block_docs) for s, _, end, first, *_ in plan if end == -(-sizes[s] // block_docs)]
    phases = F.broadcast(spark.createDataFrame(
        [(*row, sum(gap for first, gap in gaps if first < row[3])) for row in plan],
        "_phase_source string, _from long, _to long, _first long, _period long, _slots array<long>, _missing long"))
    taken = F.col("block") - F.col("_from")
    slot = (F.col("_first") + F.floor(taken / F.size("_slots")) * F.col("_period")
            + F.get("_slots", (taken % F.size("_slots")).cast("int")))
    timed = ranked.join(phases, (F.col("_source") == F.col("_phase_source")) & (F.col("block") >= F.col("_from"))
                        & (F.col("block") < F.col("_to"))).withColumn("slot", slot)
    position = F.col("slot") * block_docs + F.col("_row") % block_docs - F.col("_missing")
    return timed.withColumn("position", position).select(*rows.columns, "block", "slot", "position")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a mix whose weights follow the square roots of the sources' sizes."""
    documents = read_table(spark, tables_dir, "documents")
    return mixed_positions(documents.select("doc_id", "source"))
