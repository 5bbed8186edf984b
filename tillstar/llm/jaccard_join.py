"""Exact similarity join of documents on word shingles, by universe partitioning.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. For sets of a given size band the threshold bounds how many shingles two
linked sets can differ in. The hash universe is cut into more segments than that
bound, so linked sets agree entirely on at least one segment: the pigeonhole. Every
set is indexed by the contents of its segments.

Segments that hold only widespread shingles (a licence text, a common passage) would
gather strangers, so each set spends its budget where candidates are cheap: such
segments and empty ones get nothing. Where the other segments alone do not reach the
bound, a segment counts twice by also indexing its neighbourhood, its contents less one
shingle. Sets that still fall short are indexed by a rare-first prefix of single
shingles. Which shingles are widespread is estimated from a bounded sample; the
estimate moves cost only, never results.

Candidates are verified on the words themselves.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm import text_hash as th
from tillstar.llm.bit_filter import BitFilter, build_filter
from tillstar.llm.linking import PARITIES, link_buckets, set_parities
from tillstar.llm.storage import release, stage

U64 = np.uint64
SAMPLE_SETS = 20_000
WIDESPREAD_IN_SAMPLE = 5
MAX_WIDESPREAD = 200_000
WEAK, PREFIX = U64(0x5851F42D4C957F2D), U64(0x14057B7EF767814F)


def size_bands(largest: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Lower set size of each band, and by how many shingles linked sets of the band can differ.

    Sizes grow by 1/threshold from band to band, so a linked pair lies in one band or in
    two neighbouring ones; it is found in the lower of them.
    """
    lower = [1]
    while lower[-1] <= largest:
        lower.append(max(lower[-1] + 1, math.ceil(lower[-1] / threshold)))
    small = np.array(lower[1:]) - 1
    most = small + np.floor(small / threshold + 1e-9)
    return np.array(lower[:-1]), np.floor(most * (1 - threshold) / (1 + threshold) + 1e-9).astype(np.int64)


def set_keys(hashes: np.ndarray, bounds: np.ndarray, threshold: float, widespread: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray]:
    """Index keys of shingle sets, and the row each key belongs to.

    Any two rows whose sets reach the threshold share a key.
    """
    sizes = np.diff(bounds)
    if not len(hashes):
        return np.zeros(0, dtype=U64), np.zeros(0, dtype=np.int64)
    lower, differ = size_bands(int(sizes.max()), threshold)
    row = np.repeat(np.arange(len(sizes)), sizes)
    at = np.searchsorted(widespread, hashes)
    rare = np.ones(len(hashes), dtype=bool)
    rare[at < len(widespread)] = widespread[at[at < len(widespread)]] != hashes[at < len(widespread)]
    mixed = th.mix(hashes ^ WEAK)
    keys, rows = [], []
    own = np.searchsorted(lower, sizes, "right") - 1
    for step in (0, 1):
        band = own - step
        used = np.repeat((band >= 0) & (sizes > 0), sizes)
        need = differ[np.maximum(band, 0)] + 1
        segments = need + need // 12 + 1
        h, r = hashes[used], row[used]
        if not len(h):
            continue
        segment = ((h >> U64(32)) * segments[r].astype(U64)) >> U64(32)
        new = np.ones(len(h), dtype=bool)
        new[1:] = (r[1:] != r[:-1]) | (segment[1:] != segment[:-1])
        start = np.flatnonzero(new)
        n_rare = np.add.reduceat(rare[used].astype(np.int64), start)
        place = th.mix((band[r[start]].astype(U64) << U64(40)) + segment[start] + U64(1))
        content = np.add.reduceat(mixed[used], start) + place
        cheap, of = n_rare > 0, r[start]
        keys.append(th.mix(content[cheap]))
        rows.append(of[cheap])

        short = np.bincount(of[cheap], minlength=len(sizes)) < need
        if not (short & (band >= 0) & (sizes > 0)).any():
            continue
        weak = cheap & short[of]
        keys.append(th.mix(content[weak] ^ WEAK))
        rows.append(of[weak])
        owner = np.cumsum(new) - 1
        near = (weak & (n_rare > 1))[owner]
        keys.append(th.mix((content[owner[near]] - mixed[used][near]) ^ WEAK))
        rows.append(r[near])

        reach = np.bincount(of, np.minimum(n_rare, 2), minlength=len(sizes))
        for i in np.flatnonzero(short & (reach < need) & (band >= 0) & (sizes > 0)):
            a, b = bounds[i], bounds[i + 1]
            order = np.argsort(~rare[a:b], kind="stable")
            length = (b - a) - math.ceil(threshold * (b - a) - 1e-9) + 1
            keys.append(th.mix(hashes[a:b][order[:length]] ^ PREFIX))
            rows.append(np.full(length, i))
    return np.concatenate(keys), np.concatenate(rows)


def _batches(row: Callable[[np.ndarray, np.ndarray, int], pa.RecordBatch], text: str
             ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in th.text_chunks(batch.column(text)):
                yield row(batch.slice(first, len(offsets) - 1), data, offsets)
    return run


def _set_ids(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return th.mix(th.row_sums(th.mix(hashes), bounds) + np.diff(bounds).astype(U64))


def shingle_set_ids(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_id) and parities of every document; equal sets have equal ids."""
    def row(batch, data, offsets):
        hashes, bounds = th.shingle_sets(data, offsets, width)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(np.diff(bounds)),
             *(pa.array(th.signed(x)) for x in (_set_ids(hashes, bounds), *set_parities(hashes, bounds)))], names)
    names = ["doc_id", "n_shingles", "set_id", *PARITIES]
    return docs.select("doc_id", "text").mapInArrow(_batches(row, "text"), ", ".join(f"{name} long" for name in names))


def indexed_sets(docs: DataFrame, width: int, threshold: float, widespread, wanted=None) -> DataFrame:
    """(bucket, node): every index key of every document's shingle set, with the set's id.

    With ``wanted``, only the keys which that filter lets through.
    """
    def row(batch, data, offsets):
        hashes, bounds = th.shingle_sets(data, offsets, width)
        keys, rows = set_keys(hashes, bounds, threshold, widespread.value)
        ids = _set_ids(hashes, bounds)
        if wanted is not None:
            hit = wanted.value(keys)
            keys, rows = keys[hit], rows[hit]
        return pa.RecordBatch.from_arrays(
            [pa.array(th.signed(keys)), pa.array(th.signed(ids[rows]))], ["bucket", "node"])
    return docs.select("text").mapInArrow(_batches(row, "text"), "bucket long, node long")


def widespread_shingles(docs: DataFrame, sets: DataFrame, width: int) -> np.ndarray:
    """Hashes of shingles that occur in several of at most ``SAMPLE_SETS`` different sets."""
    sample = sets.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).orderBy("set_id").limit(SAMPLE_SETS)

    def row(_, data, offsets):
        return pa.RecordBatch.from_arrays([pa.array(th.signed(th.shingle_sets(data, offsets, width)[0]))], ["h"])
    found = (docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id")), "doc_id", "left_semi")
             .select("text").mapInArrow(_batches(row, "text"), "h long")
             .groupBy("h").count().where(F.col("count") >= WIDESPREAD_IN_SAMPLE)
             .orderBy(F.desc("count"), "h").limit(MAX_WIDESPREAD).select("h").toArrow())
    return np.sort(found["h"].to_numpy().view(U64))


def word_shingle_set(text: str, width: int) -> set:
    """The shingles themselves, as tuples of words."""
    words = text.encode().lower().split()
    if len(words) < width:
        return {tuple(words)} if words else set()
    return set(zip(*(words[i:] for i in range(width))))


def _similar(width: int, threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    per_mille = round(1000 * threshold)

    def run(batches):
        last, shingles = None, set()
        for batch in batches:
            keep = []
            for of_b, text_a, text_b in zip(batch["b"].to_pylist(), batch["text_a"], batch["text_b"]):
                if of_b != last:
                    last, shingles = of_b, word_shingle_set(text_b.as_py(), width)
                other = word_shingle_set(text_a.as_py(), width)
                common = len(shingles & other)
                keep.append(1000 * common >= per_mille * (len(shingles) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def similar_documents(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row per document: (doc_id, n_shingles, component_id).

    ``docs`` has columns doc_id and text; others are ignored. ``component_id`` is the
    smallest doc_id reachable over links of similarity ``threshold`` or more, the
    document's own included. Null, empty and blank texts have no shingles and link with
    nothing. Rows that repeat a doc_id are treated as documents of their own with that
    id; a null doc_id is reported with the smallest id of its component, if any.
    """
    spark = docs.sparkSession
    sets = stage(shingle_set_ids(docs, width))
    widespread = spark.sparkContext.broadcast(widespread_shingles(docs, sets, width))

    shared = stage(indexed_sets(docs, width, threshold, widespread).groupBy("bucket")
                   .agg(F.min("node").alias("lo"), F.max("node").alias("hi")).where("lo <> hi").select("bucket"))
    wanted: BitFilter = spark.sparkContext.broadcast(build_filter(shared))
    members = stage(indexed_sets(docs, width, threshold, widespread, wanted).distinct().join(shared, "bucket"))

    keepers = stage(sets.where("n_shingles > 0").groupBy(F.col("set_id").alias("node"))
                    .agg(F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in PARITIES),
                         F.first("n_shingles").alias("size"))
                    .join(members.select("node").distinct(), "node"))
    texts = stage(docs.select("doc_id", "text").join(keepers.select("doc_id", "node"), "doc_id")
                  .select("node", "text").dropDuplicates(["node"]))

    def linked(pairs: DataFrame) -> DataFrame:
        both = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
                .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"))
        return both.select("a", "b", "text_a", "text_b").mapInArrow(_similar(width, threshold), "a long, b long")

    components = link_buckets(members, keepers.drop("doc_id"), linked, threshold)
    release(shared, members, texts, keepers)
    placed = sets.join(components.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id")))
    smallest = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
