"""Connected components of a link table, and the links needed to find them within large groups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.storage import stored


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """(node, component): the smallest node reachable from each node that has a link.

    `links` holds pairs (a, b) of longs, in either direction; pairs with NULL or with
    a = b are ignored. Each step hangs every node's neighbours on the smallest of them,
    which ends after about log2(n) steps with one star per component. Links stay
    distributed and are written to `folder` after each step; only their number and a
    checksum reach the driver.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, seen, step = stored(edges, f"{folder}/links-0"), None, 0
    while True:
        summary = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if summary == seen or not summary[0]:
            break
        seen, step = summary, step + 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = larger.where("a <> b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        smaller = edges.join(least, "a")
        edges = smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))).where("a <> b").distinct()
        edges = stored(edges, f"{folder}/links-{step}")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select("b", F.col("b").alias("component")).distinct().toDF("node", "component"))


LEADERS = 8
SKETCH_WORDS = 8


def links_within_groups(entries: DataFrame, percent: int, linked: Callable[[DataFrame], DataFrame], folder: str,
                        sketches: DataFrame | None = None) -> DataFrame:
    """Links (a, b) that connect all classes connected by links between members of one group.

    `entries` has one row per group and member: key, class_id, n (size of its set), left (the most
    shingles a partner found here can share with it) and shared (the share of its shingles that
    other classes hold). `linked` keeps those of given pairs (a, b) that reach `percent`.

    Every member is first compared with a few leaders, the members that share most: what links with
    an edited copy mostly links with the text it was made from. After that only members still in
    different components are compared, if their sizes allow a link. So a large group of near copies
    costs pairs in proportion to its size.

    `sketches`, if given, holds class_id and bits, SKETCH_WORDS longs: a bit for each of the set's shingles, by hash. Each
    bit that only one of two sets has set stands for a shingle the other lacks, which rules out most
    pairs of copies that were edited in different places.
    """
    most = F.least("left", "other_left")
    possible = 100 * most >= percent * (F.col("n") + F.col("other_n") - most)
    draw = F.pmod(F.xxhash64("class_id"), F.lit(LEADERS))
    chosen = F.array_compact(F.array(*[F.max(F.when(draw == k, F.struct("shared", "class_id", "n", "left"))) for k in range(LEADERS)]))
    leaders = entries.groupBy("key").agg(chosen.alias("chosen")).select("key", F.explode("chosen").alias("c")).select(
        "key", F.col("c.class_id").alias("a"), F.col("c.n").alias("other_n"), F.col("c.left").alias("other_left"))
    first = entries.join(leaders, "key").where((F.col("class_id") != F.col("a")) & possible)
    links = stored(linked(first.select("a", F.col("class_id").alias("b")).distinct()), f"{folder}/leader-links")

    found = connected_components(links, f"{folder}/leaders")
    placed = entries.join(found.withColumnRenamed("node", "class_id"), "class_id", "left").withColumn(
        "component", F.coalesce("component", "class_id"))
    open_groups = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                            F.min("n").alias("least")).where("low <> high").select("key", "least")
    rest = placed.join(open_groups, "key").where(100 * F.col("left") >= percent * (F.col("n") + F.col("least") - F.col("left")))
    rest = stored(rest.join(sketches, "class_id") if sketches else rest, f"{folder}/open")
    other = rest.select("key", F.col("class_id").alias("b"), F.col("component").alias("c"),
                        *[F.col(name).alias(f"other_{name}") for name in rest.columns if name in ("n", "left", "bits")])
    if sketches:
        lacking = lambda one, two: sum(F.bit_count(F.get(one, k).bitwiseAND(F.bitwise_not(F.get(two, k)))) for k in map(F.lit, range(SKETCH_WORDS)))
        both = F.least(F.col("n") - lacking("bits", "other_bits"), F.col("other_n") - lacking("other_bits", "bits"))
        possible &= 100 * both >= percent * (F.col("n") + F.col("other_n") - both)
    cross = rest.join(other, "key").where((F.col("class_id") < F.col("b")) & (F.col("component") != F.col("c"))
                                          & possible).select(F.col("class_id").alias("a"), "b").distinct()
    return links.unionByName(linked(cross))


def document_components(sets: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """(doc_id, n_shingles, component_id): the smallest doc_id reachable by `links` between classes.

    `sets` gives each document's class_id and n_shingles; documents of one class are connected,
    those without shingles with none.
    """
    found = connected_components(links, folder).withColumnRenamed("node", "class_id")
    classes = sets.groupBy("class_id").agg(F.min("doc_id").alias("first_doc"))
    linked = classes.join(found, "class_id", "left").withColumn("component", F.coalesce("component", "class_id"))
    named = linked.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = linked.join(named, "component").select("class_id", "component_id")
    empty = F.col("n_shingles") == 0
    return sets.where(~empty).join(named, "class_id").select("doc_id", "n_shingles", "component_id").unionByName(
        sets.where(empty).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
