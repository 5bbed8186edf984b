"""Removal of lines that closely resemble an earlier line of the corpus.

Lines are compared as sets of character shingles, windows of ``WIDTH`` bytes. The
``MINIMA`` smallest shingle hashes are a line's signature; every pair of them is a band.
Two lines of similarity 0.8 share a band with a probability over 0.99, closer ones more
surely. Lines that share a band are compared exactly, linked lines are joined into
components, and only the first line of each component stays. Lines of up to ``WIDTH``
bytes are one shingle, so they resemble only equal ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm import text_hash as th
from tillstar.llm.linking import PARITIES, link_buckets, set_parities
from tillstar.llm.storage import release, stage

U64 = np.uint64
WIDTH = 8
MINIMA = 5


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's distinct shingle hashes in ascending order, and the line offsets into them.

    A line shorter than a shingle is one itself.
    """
    padded = np.concatenate([data, np.zeros(WIDTH, dtype=np.uint8)])
    windows = np.zeros(len(data) + 1, dtype=U64)
    for i in range(WIDTH):
        windows |= padded[i:i + len(windows)].astype(U64) << U64(8 * i)
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - (WIDTH - 1), 1)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    hashes = th.mix(windows[np.arange(bounds[-1]) + np.repeat(offsets[:-1] - bounds[:-1], counts)])
    short = np.flatnonzero(lengths < WIDTH)
    if len(short):
        own = windows[offsets[short]] & ((U64(1) << (U64(8) * lengths[short].astype(U64))) - U64(1))
        hashes[bounds[short]] = th.mix(th.mix(own) + lengths[short].astype(U64) + U64(1))
    return th.distinct_in_rows(hashes, bounds)


def bands(least: Column) -> Column:
    """Hashes of all pairs of the smallest hashes; of the only one if there is no pair."""
    return F.array_compact(F.array(
        F.when(F.size(least) == 1, F.xxhash64(F.get(least, F.lit(0)))),
        *(F.when(F.size(least) > j, F.xxhash64(F.get(least, F.lit(i)), F.get(least, F.lit(j))))
          for i, j in combinations(range(MINIMA), 2))))


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, signature) of every line (line_id, line): its ``MINIMA`` smallest shingle hashes, or all if there are fewer."""
    for batch in batches:
        for first, data, offsets in th.text_chunks(batch["line"]):
            hashes, bounds = shingle_sets(data, offsets)
            least = np.arange(len(hashes)) - np.repeat(bounds[:-1], np.diff(bounds)) < MINIMA
            ends = np.concatenate([[0], np.cumsum(np.minimum(np.diff(bounds), MINIMA))])
            signature = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(th.signed(hashes[least])))
            yield pa.RecordBatch.from_arrays(
                [batch["line_id"].slice(first, len(offsets) - 1), signature], ["node", "signature"])


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, size) and parities of every line (line_id, line)."""
    for batch in batches:
        for first, data, offsets in th.text_chunks(batch["line"]):
            hashes, bounds = shingle_sets(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch["line_id"].slice(first, len(offsets) - 1), pa.array(np.diff(bounds)),
                 *(pa.array(th.signed(x)) for x in set_parities(hashes, bounds))], ["node", "size", *PARITIES])


def _similar(texts: DataFrame, threshold: float) -> Callable[[DataFrame], DataFrame]:
    """Exact test of pairs of lines."""
    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in th.text_chunks(batch["line_a"]):
                part = batch.slice(first, len(offsets) - 1)
                sets = [shingle_sets(data, offsets), shingle_sets(*th.text_bytes(part["line_b"]))]
                # With its row's number in each hash, one search finds what the two sets of every row share.
                rows = [np.repeat(np.arange(len(part)), np.diff(bounds)) for _, bounds in sets]
                keys = [th.mix(hashes + th.mix(row.astype(U64))) for (hashes, _), row in zip(sets, rows)]
                common = np.bincount(rows[0][np.isin(keys[0], keys[1])], minlength=len(part))
                sizes = sum(np.diff(bounds) for _, bounds in sets)
                yield part.select(["a", "b"]).filter(pa.array(common >= threshold * (sizes - common)))

    def linked(pairs: DataFrame) -> DataFrame:
        lines = [texts.select(F.col("line_id").alias(x), F.col("line").alias(f"line_{x}")) for x in "ab"]
        return pairs.join(lines[0], "a").join(lines[1], "b").select("a", "b", "line_a", "line_b").mapInArrow(test, "a long, b long")
    return linked


def deduplicate_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """All rows of ``docs`` with repeated lines taken out of ``text``, and n_lines and n_removed.

    Lines end at line feeds. Of lines linked by a similarity of ``threshold`` or more,
    directly or through others, the first one stays: by doc_id, and within equal ids and
    inside a text by position. Blank lines are never compared and stay. A text left
    without lines is empty; null and empty texts stay as they are. Columns named like the
    new ones are replaced.
    """
    docs = docs.drop("n_lines", "n_removed")
    rows = stage(docs.select(F.struct(*docs.columns).alias("document"), F.monotonically_increasing_id().alias("_row")))
    text = F.col("document.text")
    lines = (rows.select("_row", "document.doc_id", F.posexplode(F.split(text, "\n", -1)).alias("at", "line"))
             .where(F.trim("line") != "").withColumn("line_id", F.xxhash64("line")))
    places = stage(lines.select("_row", "doc_id", "at", "line_id"))
    texts = lines.select("line_id", "line")
    signed = stage(texts.dropDuplicates(["line_id"]).mapInArrow(_signed, "node long, signature array<long>"))
    banded = signed.select("node", F.explode(bands(F.col("signature"))).alias("bucket"))
    shared = stage(banded.groupBy("bucket").count().where("count > 1").select("bucket"))
    members = stage(banded.join(shared, "bucket").select("bucket", "node"))
    release(signed, shared)
    # Only lines that share a band are stored once more, to be compared.
    compared = stage(texts.join(members.select(F.col("node").alias("line_id")).distinct(), "line_id", "left_semi")
                     .dropDuplicates(["line_id"]))
    sketches = stage(compared.mapInArrow(_sketched, ", ".join(f"{name} long" for name in ("node", "size", *PARITIES))))
    components = link_buckets(members, sketches, _similar(compared, threshold), threshold)
    release(members, compared, sketches)

    placed = (places.join(components.withColumnRenamed("node", "line_id"), "line_id", "left")
              .select(F.coalesce("component", "line_id").alias("component"), F.struct("doc_id", "_row", "at").alias("place")))
    first = (placed.groupBy("component").agg(F.min("place").alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("component", "first"))
    removed = (placed.join(first, "component").where("place <> first")
               .groupBy(F.col("place._row").alias("_row")).agg(F.collect_list("place.at").alias("_removed")))
    kept = F.filter(F.split(text, "\n", -1), lambda _, i: ~F.array_contains("_removed", i))
    return rows.join(removed, "_row", "left").select(
        *(F.col("document")[c].alias(c) if c != "text" else
          F.when(F.col("_removed").isNull(), text).otherwise(F.array_join(kept, "\n")).alias("text") for c in docs.columns),
        F.when(F.length(text) > 0, F.size(F.split(text, "\n", -1))).otherwise(0).alias("n_lines"),
        F.when(F.col("_removed").isNull(), 0).otherwise(F.size("_removed")).alias("n_removed"))
