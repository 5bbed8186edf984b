"""Connected components of links, and links found through shared buckets."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tillstar.llm.storage import release, stage

PARITIES = [f"parity_{i}" for i in range(8)]
MORE_HUBS = 16
U64 = np.uint64


def _are_stars(edges: DataFrame) -> bool:
    """Whether every edge leads from a node with no other edge to a node with no edge onwards."""
    ends = edges.select(F.col("a").alias("x"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    onward = ends.groupBy("x").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 0 and up + down > 1")
    return onward.isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: columns (node, component).

    ``links`` has columns (a, b) in any direction. Alternates two star steps that
    re-hang every node's neighbours under the smallest one; the number of rounds
    grows with the logarithm of a component's size. Every round is staged.
    """
    edges = stage(links.where("a <> b")
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _are_stars(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = stage(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                      .distinct())
        release(edges)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(least, "a")
        edges = stage(joined.select("a", F.col("m").alias("b"))
                      .union(joined.select(F.col("b").alias("a"), F.col("m").alias("b")))
                      .where("a <> b").distinct())
        release(large)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def set_parities(hashes: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The ``PARITIES`` of every row's set of hashes: 512 bits, each set where an odd number of them falls."""
    word, bit = hashes >> U64(6) & U64(7), U64(1) << (hashes & U64(63))
    filled = np.flatnonzero(np.diff(bounds))
    out = np.zeros((len(PARITIES), len(bounds) - 1), dtype=U64)
    if len(filled):
        for i, row in enumerate(out):
            row[filled] = np.bitwise_xor.reduceat(np.where(word == i, bit, U64(0)), bounds[filled])
    return list(out)


def _may_link(threshold: float) -> Column:
    """False only for pairs of sets that cannot reach the Jaccard similarity ``threshold``.

    Sets differ in at least as many shingles as their parities differ in bits, and in at
    least as many as their sizes differ by.
    """
    bits = reduce(add, (F.bit_count(F.col(name).bitwiseXOR(F.col(f"{name}_b"))) for name in PARITIES))
    return (F.greatest(bits, F.abs(F.col("size") - F.col("size_b"))) * (1 + threshold)
            <= (F.col("size") + F.col("size_b")) * (1 - threshold) + 1e-6)


def _possible(pairs: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose sketches allow the similarity ``threshold``."""
    others = sketches.select(F.col("node").alias("b"), *(F.col(c).alias(f"{c}_b") for c in ("size", *PARITIES)))
    return (pairs.join(sketches.withColumnRenamed("node", "a"), "a").join(others, "b")
            .where(_may_link(threshold)).select("a", "b"))


def _merged(components: DataFrame, links: DataFrame) -> DataFrame:
    """The components (node, component) after joining those that the links (a, b) between nodes connect."""
    label = [components.select(F.col("node").alias(x), F.col("component").alias(f"of_{x}")) for x in "ab"]
    between = stage(links.join(label[0], "a").join(label[1], "b").select(F.col("of_a").alias("a"), F.col("of_b").alias("b")))
    if between.isEmpty():
        release(between)
        return components
    into = connected_components(between).select(F.col("node").alias("component"), F.col("component").alias("into"))
    merged = stage(components.join(into, "component", "left").select("node", F.coalesce("into", "component").alias("component")))
    release(components, between)
    return merged


def link_buckets(members: DataFrame, sketches: DataFrame, linked: Callable[[DataFrame], DataFrame],
                 threshold: float) -> DataFrame:
    """Components of the sets that share a bucket and pass an exact test.

    ``members`` has distinct rows (bucket, node); ``sketches`` has each node's size and
    :func:`set_parities`; ``linked`` takes pairs (a, b) and returns those of similarity
    ``threshold`` or more. A bucket is never expanded into all its pairs: its members are
    tested against hubs, the nodes that share buckets with most others, such as the original
    among edited copies. First every bucket has one hub, so there are no more pairs than members;
    then only buckets that still span several components go on, each time with many times as many
    hubs, until every pair across components of a bucket has been tested. Sketches rule out most
    pairs before anything larger is read for them. Returns (node, component) for all nodes;
    ``members`` is deleted if it was staged, as a copy with each node's weight takes its place.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n"))
    weight = F.sum("n").over(Window.partitionBy("node"))
    rest = stage(members.join(sizes, "bucket").select("bucket", "node", weight.alias("weight")))
    release(members)
    hubs = rest.groupBy("bucket").agg(F.max(F.struct("weight", "node")).alias("hub"))
    pairs = stage(rest.join(hubs, "bucket").where("node <> hub.node")
                  .select(F.greatest("node", "hub.node").alias("a"), F.least("node", "hub.node").alias("b")).distinct())
    possible = stage(_possible(pairs, sketches, threshold))
    release(pairs)
    components = _merged(stage(rest.select("node", F.col("node").alias("component")).distinct()), linked(possible))
    release(possible)
    tested, n_hubs = 1, MORE_HUBS
    while True:
        labelled = rest.select("bucket", "node", "weight").join(components, "node")
        # The last member of a bucket has met all others once they were hubs.
        open_buckets = (labelled.groupBy("bucket")
                        .agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.count("*").alias("n"))
                        .where((F.col("lo") != F.col("hi")) & (F.col("n") > tested + 1)).select("bucket"))
        still_open = stage(labelled.join(open_buckets, "bucket"))
        release(rest)
        rest = still_open
        if rest.isEmpty():
            release(rest)
            return components
        rank = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("weight"), F.desc("node")))
        ranked = stage(rest.withColumn("rank", rank).where(F.col("rank") > tested).drop("weight").join(sketches, "node"))
        hubs = (ranked.where(F.col("rank") <= tested + n_hubs)
                .select("bucket", *(F.col(c).alias(f"{c}_b") for c in ("node", "component", "rank", "size", *PARITIES))))
        pairs = stage(ranked.join(hubs, (ranked["bucket"] == hubs["bucket"]) & (F.col("rank") > F.col("rank_b"))
                                  & (F.col("component") != F.col("component_b")) & _may_link(threshold))
                      .select(F.greatest("node", "node_b").alias("a"), F.least("node", "node_b").alias("b")).distinct())
        release(ranked)
        components = _merged(components, linked(pairs))
        release(pairs)
        tested, n_hubs = tested + n_hubs, MORE_HUBS * n_hubs
